"""Per-installation configuration."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SheetLayout:
    """Maps the columns of a sign-up sheet to the fields of a portal user.

    Attributes:
        name: Name column, or several columns whose values are joined with a space.
        email: Email address column.
        enabled: Column that holds ``true_value`` for approved users.
        mark: Optional column that a sync sets once it has processed the row.
        position: Row number column. For duplicate emails, the later row takes precedence.
        true_value: The exact string that is treated as true.
    """

    name: str | tuple[str, ...] = ("first_name", "last_name")
    email: str = "email_address"
    enabled: str = "approved"
    mark: str | None = "approved_in_portal"
    position: str = "row_no"
    true_value: str = "Yes"

    @property
    def name_headings(self) -> tuple[str, ...]:
        return (self.name,) if isinstance(self.name, str) else tuple(self.name)

    @property
    def headings(self) -> tuple[str, ...]:
        mark_cols = (self.mark,) if self.mark else ()
        return (
            self.position,
            *self.name_headings,
            self.email,
            self.enabled,
            *mark_cols,
        )


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs.

    Attributes:
        admins: Emails granted every loaded study. A user is created if the sheet provides none.
        allowed_orgs: Top-level folders of the share to catalogue; ``None`` allows all.
        download_dir: Prefix of the ``stored_path`` assigned to downloaded bodies.
        store_root: The folder that ``/`` maps to in stored paths, for a plain-file store that has
            bodies outside ``download_dir``, such as a migrated store.
        scatter_store: Name files by a hash of their stored path and shard them across 256
            subfolders, for stores too large for a single folder.
        rehash_bodies: Hash every listed body on each refresh, even if its size and mtime are
            unchanged. This detects silent corruption immediately, but reads the whole store.
        link_dir: Prefix of the version folders named in manifests and logs.
        dashboard_url: Prefix of the report links on the status page.
        authority_prefix: Prefix that the portal adds to a study identifier in a grant.
        sheet: Column mapping for the sign-up sheet.
        strict: Abort the whole sync if a path is listed with two hashes, instead of quarantining
            only that study.
        retire_vanished_orgs: Also mark studies unavailable when their organisation is missing.
            Off by default, since a missing top-level folder is more often an outage than a removal.
        require_validation_pass: Import only versions that passed validation.
        full_refresh: Revoke grants on loaded studies that are no longer in their access files.
        loose_grant_check: Treat a grant as existing if any of the email's authorities contains the
            study identifier, matching portals that check with SQL ``LIKE``.
        sync_users: Merge the sign-up sheet into the portal's users on every refresh.
    """

    admins: tuple[str, ...] = ()
    allowed_orgs: tuple[str, ...] | None = None
    download_dir: str = "/importer/files"
    store_root: str | None = None
    scatter_store: bool = False
    rehash_bodies: bool = False
    link_dir: str = "/study_link_dir"
    dashboard_url: str = "/dashboard"
    authority_prefix: str = "portal:"
    sheet: SheetLayout = SheetLayout()
    strict: bool = False
    retire_vanished_orgs: bool = False
    require_validation_pass: bool = False
    full_refresh: bool = False
    loose_grant_check: bool = False
    sync_users: bool = True
