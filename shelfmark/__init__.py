"""Shelfmark: a content-addressed catalog of study folders, built on Apache Spark.

Research groups upload study folders to a file share. Shelfmark turns listings of that share into a
version history, tracks which version validates and loads into a data portal, keeps the
portal's users and grants in sync, and publishes status dashboards.
"""

__version__ = "0.1.0"
