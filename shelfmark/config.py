"""TOML configuration for an installation. See the README for a full example."""

import pkgutil
import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from shelfmark.errors import ConfigError
from shelfmark.plans.feeds import Feed, FolderFeed, TableFeed
from shelfmark.plans.site import Site
from shelfmark.plans.tools import StudyTools
from shelfmark.settings import Settings, SheetLayout
from shelfmark.sources.file_store import FileSource
from shelfmark.sources.portal_database import PortalDatabase
from shelfmark.streaming.crawl import HostedFeed


@dataclass(frozen=True)
class Config:
    """A site's storage location, data source and external connections.

    Attributes:
        root: The site's root directory on shared storage.
        share: A directory tree ``org/study/...`` that cycles list and download from directly.
        client: Alternative to ``share``: the ``module:function`` that returns the
            :class:`~shelfmark.sources.paged_share.PagedShare` for a hosted share.
        sheet: The sign-up sheet used with ``share`` or ``client``, as a CSV file or directory.
        tables: Alternative to ``share`` and ``client``: a table directory where another process
            writes the listing, file contents and sign-up sheet.
        portal: Keyword arguments for :class:`~shelfmark.sources.portal_database.PortalDatabase`.
    """

    root: str
    share: str | None = None
    client: str | None = None
    sheet: str | None = None
    tables: str | None = None
    settings: Settings = Settings()
    tools: StudyTools | None = None
    portal: dict | None = field(default=None, repr=False)

    def site(self, spark: SparkSession) -> Site:
        portal = PortalDatabase(spark, **self.portal) if self.portal else None
        return Site(spark, self.root, self.settings, self.tools, portal)

    def feed(self, site: Site) -> Feed:
        if self.tables:
            return TableFeed(site, self.tables)
        return (HostedFeed if self.client else FolderFeed)(
            site, self.origin(), self.sheet
        )

    def origin(self) -> FileSource:
        """Return the share that file contents are downloaded from.

        Raises:
            ConfigError: The site reads its content from ``tables`` and has no share.
        """
        if self.tables:
            raise ConfigError("A site that is fed from tables downloads nothing.")
        return pkgutil.resolve_name(self.client)() if self.client else self.share


def load_config(path: str) -> Config:
    """Load and validate a site's config file, failing fast before any cluster time is used.

    Raises:
        ConfigError: The file is unreadable, or has a missing or unknown key.
    """
    try:
        raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if len(raw_config.keys() & {"share", "client", "tables"}) != 1:
            raise ValueError("give either 'share' or 'tables', or else a 'client'")
        settings = raw_config.pop("settings", {})
        settings["sheet"] = SheetLayout(**raw_config.pop("sheet_layout", {}))
        if "tables" not in raw_config:
            settings.setdefault("download_dir", f"{raw_config.get('root')}/files")
        tools = StudyTools(**raw_config.pop("tools")) if "tools" in raw_config else None
        return Config(**raw_config, settings=Settings(**settings), tools=tools)
    except (OSError, TypeError, ValueError) as error:
        raise ConfigError(f"{path}: {error}") from error
