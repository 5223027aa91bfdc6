"""Joins, windows and hashes that stay distributed under heavy key skew."""
