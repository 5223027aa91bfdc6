"""Readers and writers: table folders, committed state, listing pages, raw files, sheets, JDBC."""
