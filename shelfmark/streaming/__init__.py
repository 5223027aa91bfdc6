"""Structured Streaming versions of the jobs, for continuously arriving input.

Each ``follow_*`` function starts a query that merges a stream into a site. Every merge is
idempotent and independent of arrival order, so replays and late data are safe. A micro-batch
scans its target tables, but shuffles and writes only the affected rows.
"""
