"""Command-line interface for running a site's cycles, streams and maintenance jobs, or a query."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmark.config import Config, load_config
from shelfmark.errors import ConfigError, CorruptContentError
from shelfmark.operators.content import verify_files
from shelfmark.operators.grants import audit_grants
from shelfmark.operators.metadata import reconcile_with_portal, get_version_meta_files
from shelfmark.plans import cycles, maintenance
from shelfmark.plans.migrate import migrate
from shelfmark.plans.patrol import BATCH_BYTES, patrol, get_patrol_checkpoint
from shelfmark.plans.poll import Poll
from shelfmark.plans.portal_sync import editing_portal, revoke_withdrawn
from shelfmark.plans.publish import audit_site, export_files, mend_site, publish_site
from shelfmark.plans.repair import download_queued
from shelfmark.plans.site import Site
from shelfmark.plans.views import create_views
from shelfmark.queries.index import discover_queries
from shelfmark.schemas import CATALOG_TABLES, FILES, OUTCOMES, PORTAL_TABLES, SHEET
from shelfmark.session import build_session
from shelfmark.sources.content import ContentStore
from shelfmark.sources.dumps import DumpReader
from shelfmark.sources.listing_pages import stream_pages
from shelfmark.sources.tables import TableFolder
from shelfmark.streaming.crawl import crawl, follow_share
from shelfmark.streaming.listing import follow_catalog, follow_new_hashes
from shelfmark.streaming.outcomes import follow_daily_counts, follow_flags
from shelfmark.streaming.runner import stream_table
from shelfmark.streaming.users import follow_sign_ups
from shelfmark.workspace import scratch_scope

CYCLES = {"refresh": cycles.refresh, "hourly": cycles.hourly, "nightly": cycles.nightly}

# Settings that a cycle's command-line options may override for one run.
CYCLE_OPTIONS = ("admins", "full_refresh", "sync_users")

# Streams that read a single table's Parquet files. The other two read listing pages.
ROW_STREAMS = {
    "flags": (follow_flags, OUTCOMES),
    "daily-counts": (follow_daily_counts, OUTCOMES),
    "sign-ups": (follow_sign_ups, SHEET),
}

MAX_DISPLAY_ROWS = 50
OUTPUT_HELP = (
    "a new folder for the whole result, as Parquet; without it the first rows are shown"
)
INTERVAL_HELP = 'such as "1 minute"; without it, stop once caught up'

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a stage was aborted or a check failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        return arguments.run(spark, arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_site_command(
        name: str, handler: Command, help_text: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text or handler.__doc__)
        subparser.add_argument(
            "config", type=_parse_config_arg, help="the site's TOML file"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_site_command("init", _init).add_argument("--from-tables", metavar="FOLDER")
    for name, cycle in CYCLES.items():
        cycle_parser = add_site_command(name, _run_cycle, cycle.__doc__)
        cycle_parser.add_argument(
            "--admin", action="append", dest="admins", metavar="EMAIL"
        )
        cycle_parser.add_argument(
            "--full-refresh", action=argparse.BooleanOptionalAction
        )
        cycle_parser.add_argument("--sync-users", action=argparse.BooleanOptionalAction)
    publish_group = add_site_command("publish", _publish).add_mutually_exclusive_group()
    publish_group.add_argument(
        "--mend", action="store_true", help="also restore lost and edited files"
    )
    publish_group.add_argument(
        "--rebuild", action="store_true", help="write all files anew"
    )
    add_site_command("download", _download)
    add_site_command("scrub", _scrub).add_argument(
        "--strict",
        action="store_true",
        help="record nothing, and stop at the first mismatch",
    )
    patrol_parser = add_site_command("patrol", _patrol)
    patrol_parser.add_argument(
        "--waves", type=int, help="stop after so many; by default at the last file"
    )
    patrol_parser.add_argument(
        "--wave-bytes", type=int, default=BATCH_BYTES, help="by default 1 TiB"
    )
    add_site_command("compact", _compact)
    add_site_command("check", _check)
    add_site_command("repair", _repair)
    add_site_command("revoke", _revoke).add_argument(
        "--org", action="append", help="by default all"
    )
    add_site_command("audit", _audit).add_argument("--output", help=OUTPUT_HELP)
    add_site_command("export", _export).add_argument("folder")
    add_site_command("reconcile", _reconcile).add_argument("--output", help=OUTPUT_HELP)
    add_site_command("migrate", _migrate).add_argument(
        "folder", help="the eight tables as CSV"
    )

    dump_parser = add_site_command("dump", _dump)
    dump_parser.add_argument("folder")
    dump_parser.add_argument(
        "--csv", action="store_true", help="only the catalogue, as migrate reads it"
    )

    crawl_parser = add_site_command("crawl", _crawl)
    crawl_parser.add_argument(
        "client", help="module:function that returns a PagedShare"
    )
    crawl_parser.add_argument("inbox", help="the folder in which the pages are landed")
    crawl_parser.add_argument("--interval", help=INTERVAL_HELP)

    follow_parser = add_site_command("follow", _follow)
    follow_parser.add_argument(
        "stream", choices=["catalog", "new-hashes", *ROW_STREAMS]
    )
    follow_parser.add_argument("inbox", help="the folder in which new files appear")
    follow_parser.add_argument("--interval", help=INTERVAL_HELP)
    follow_parser.add_argument("--files-per-batch", type=int, default=1000)
    follow_parser.add_argument(
        "--page-format", choices=["json", "parquet"], default="json"
    )

    sql_parser = add_site_command("sql", _sql)
    sql_parser.add_argument(
        "statement", help='Spark SQL; "SHOW VIEWS" lists the tables'
    )
    sql_parser.add_argument("--output", help=OUTPUT_HELP)

    query_parser = subparsers.add_parser("query", help=_query.__doc__)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "folder", help="a folder with the tables as <name>.parquet"
    )
    query_parser.add_argument("--output", help=OUTPUT_HELP)
    query_parser.set_defaults(run=_query)
    return parser


def _parse_config_arg(path: str) -> Config:
    try:
        return load_config(path)
    except ConfigError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _init(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Create a site's missing tables, empty or from an export of an earlier installation."""
    site = arguments.config.site(spark)
    if arguments.from_tables:
        site.adopt(
            TableFolder(spark, arguments.from_tables), CATALOG_TABLES + PORTAL_TABLES
        )
    site.create_missing_tables()
    return 0


def _run_cycle(spark: SparkSession, arguments: argparse.Namespace) -> int:
    site = arguments.config.site(spark)
    for name in CYCLE_OPTIONS:
        if (value := getattr(arguments, name)) is not None:
            site.settings = replace(site.settings, **{name: value})
    report = CYCLES[arguments.command](site, arguments.config.feed(site))
    return 1 if report.abandoned else 0


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Stream new files from a directory into the site, resuming from the last checkpoint."""
    site = arguments.config.site(spark)
    interval = arguments.interval
    source_args = arguments.inbox, arguments.files_per_batch
    if arguments.stream in ROW_STREAMS:
        start_stream, table = ROW_STREAMS[arguments.stream]
        query = start_stream(site, stream_table(spark, table, *source_args), interval)
    elif arguments.stream == "new-hashes":
        pages = stream_pages(spark, *source_args, arguments.page_format)
        query = follow_new_hashes(site, pages, interval)
    else:
        pages = stream_pages(spark, *source_args, arguments.page_format)
        query = follow_catalog(
            site, pages, partial(_open_content_source, arguments.config, site), interval
        )
    query.awaitTermination()
    return 0


def _open_content_source(config: Config, site: Site, poll: Poll) -> ContentStore:
    """Reopen the feed for each poll so that a long-running stream sees newly landed content."""
    return config.feed(site).content_for(poll)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Update the status site's dashboards, reports and logs outside a cycle."""
    site = arguments.config.site(spark)
    publish_site(site, arguments.rebuild)
    if arguments.mend and _print_counts(faults := audit_site(site), "fault"):
        mend_site(site, faults)
    return 0


def _download(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Prefetch the files in the download queue for an upcoming sync."""
    report = download_queued(arguments.config.site(spark), arguments.config.origin())
    return 1 if _print_counts(report, "status").keys() - {"stored"} else 0


def _scrub(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Rehash all downloaded files so that the next refresh repairs corrupt ones."""
    site = arguments.config.site(spark)
    content = arguments.config.feed(site).content()
    files = site.state.read(FILES)
    try:
        if arguments.strict:
            verified_df = content.verify(files, strict=True)
        else:
            verified_df = verify_files(files, maintenance.rescan_bodies(site, content))
    except CorruptContentError as error:
        print(error)
        return 1
    return 1 if "mismatch" in _print_counts(verified_df, "status") else 0


def _patrol(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Incrementally rehash the content store so that the next refresh repairs corrupt files."""
    site = arguments.config.site(spark)
    content = arguments.config.feed(site).content()
    status_counts = _print_counts(
        patrol(site, content, arguments.wave_bytes, arguments.waves), "status"
    )
    checkpoint = get_patrol_checkpoint(site)
    print(
        "The pass is complete."
        if checkpoint is None
        else f"The pass stands at file {checkpoint}."
    )
    return 1 if status_counts.keys() - {"ok"} else 0


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Compact tables fragmented by many small appends to speed up reads."""
    print(", ".join(maintenance.compact(arguments.config.site(spark))) or "none")
    return 0


def _check(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Validate the catalog's keys and required columns, and write the violations table."""
    violation_counts = _print_counts(
        maintenance.check_catalog(arguments.config.site(spark)), "rule"
    )
    return 1 if violation_counts else 0


def _repair(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Unload all but the latest loaded version of each study."""
    changed_df = maintenance.unload_superseded_versions(arguments.config.site(spark))
    print(f"{changed_df.count()} versions changed")
    return 0


def _revoke(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Revoke all grants for loaded studies that were withdrawn from the share."""
    site = arguments.config.site(spark)
    content = arguments.config.feed(site).content()
    orgs = arguments.org and spark.createDataFrame(
        zip(arguments.org), "org_name string"
    )
    with editing_portal(site) as transaction:
        authorities = revoke_withdrawn(
            transaction, content, site.settings, org_names=orgs
        )
    print(f"{authorities.count()} authorities revoked")
    return 0


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Show which grants are effective, using the portal database if the site has one."""
    site = arguments.config.site(spark)
    portal = site.portal or site.state.snapshot()
    prefix = site.settings.authority_prefix
    audit_df = audit_grants(portal.grants, portal.users, portal.portal_studies, prefix)
    _show_or_write(audit_df, arguments.output)
    return 0


def _export(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Export the status site, the overview and the sign-up sheet's marks to a new directory."""
    export_files(arguments.config.site(spark), arguments.folder)
    return 0


def _dump(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Dump the catalog, users and grants to a new table directory, for reports or another site."""
    site = arguments.config.site(spark)
    if arguments.csv:
        DumpReader(spark, arguments.folder).write(site.state.snapshot())
    else:
        site.dump(TableFolder(spark, arguments.folder), CATALOG_TABLES + PORTAL_TABLES)
    return 0


def _migrate(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Initialize a site from a CSV database dump and count its constraint violations."""
    _print_counts(
        migrate(arguments.config.site(spark), DumpReader(spark, arguments.folder)),
        "rule",
    )
    return 0


def _reconcile(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Find studies that are missing from the portal or should no longer appear in it."""
    site = arguments.config.site(spark)
    content = arguments.config.feed(site).content()
    state = site.state.snapshot()
    meta_files = get_version_meta_files(
        state.version_files, state.files, content.facts_of
    )
    portal = site.portal or state
    prefix = site.settings.authority_prefix
    reconciled_df = reconcile_with_portal(
        state.studies,
        state.versions,
        meta_files,
        portal.portal_studies,
        portal.grants,
        prefix,
    )
    _show_or_write(reconciled_df, arguments.output)
    return 0


def _crawl(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Crawl a share with cursor pagination and write each poll's pages for the catalog stream."""
    site = arguments.config.site(spark)
    share = pkgutil.resolve_name(arguments.client)()
    if arguments.interval:
        follow_share(
            site, share, arguments.inbox, arguments.interval
        ).awaitTermination()
    else:
        crawl(site, share, arguments.inbox)
    return 0


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a SQL statement over a site's tables, logs, quarantine and dashboards."""
    create_views(arguments.config.site(spark).state.snapshot())
    _show_or_write(spark.sql(arguments.statement), arguments.output)
    return 0


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a predefined report or trial job over a directory of tables."""
    _show_or_write(
        discover_queries()[arguments.name](spark, arguments.folder), arguments.output
    )
    return 0


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _print_counts(df: DataFrame, column: str) -> dict[str, int]:
    """Print and return the row count for each value of a low-cardinality ``column``."""
    counts = dict(df.groupBy(column).count().collect())
    print(
        ", ".join(f"{count} {value}" for value, count in sorted(counts.items()))
        or "none"
    )
    return counts
