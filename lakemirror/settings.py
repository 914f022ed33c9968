"""Settings that control which tables are mirrored and where they are created in the warehouse."""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum

from lakemirror.version import __version__

COLUMN_CASINGS = ("NONE", "UPPER", "LOWER")


class RootMode(Enum):
    """How the warehouse accesses a table's files."""

    INTEGRATION = "a root per table, opened through a storage integration"
    SHARED = "one named root per namespace, which must contain the table"
    AMBIENT = "a root per table, whose access is granted outside this library"


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Configuration for one mirror. Contains only names and patterns, never secrets.

    Attributes:
        default_namespace: Target namespace for tables whose database has no dedicated namespace.
        warehouse_db: The warehouse database, also used as the prefix of generated root names.
        integration: Storage integration for generated roots. Takes precedence over ``shared_root``.
        shared_root: Name of an existing root. Takes precedence over ``ambient_access``.
        ambient_access: Generate roots without a storage integration.
        exclude_tables: Java regular expression; a table whose whole name matches is not mirrored.
        exclude_databases: Like ``exclude_tables``, but matched against database names.
        column_casing: ``UPPER`` or ``LOWER`` if field names in the data files use that case, else ``NONE``.
        tool: Tool name that generated statements record on the tables and roots they create.
        tool_version: Version recorded alongside ``tool``.
    """

    default_namespace: str | None = None
    warehouse_db: str = "lake"
    integration: str | None = None
    shared_root: str | None = None
    ambient_access: bool = False
    exclude_tables: str | None = None
    exclude_databases: str | None = None
    column_casing: str = "NONE"
    tool: str = "lakemirror"
    tool_version: str = __version__

    def __post_init__(self) -> None:
        if not self.default_namespace:
            raise ValueError("settings need a default namespace")
        if not self.warehouse_db:
            raise ValueError("settings need a warehouse database")
        if not (self.integration or self.shared_root or self.ambient_access):
            raise ValueError(
                "settings need a root mode: an integration, a shared root or ambient access"
            )
        if not re.fullmatch(r"[\w .+-]*", self.tool + self.tool_version, re.ASCII):
            raise ValueError(
                "the tool's name and version may have only letters, digits, spaces and _ . + -"
            )
        object.__setattr__(self, "column_casing", validate_casing(self.column_casing))

    @property
    def root_mode(self) -> RootMode:
        if self.integration:
            return RootMode.INTEGRATION
        return RootMode.SHARED if self.shared_root else RootMode.AMBIENT

    @property
    def root_prefix(self) -> str:
        """The name prefix for generated per-table roots."""
        return self.warehouse_db.replace('"', "").replace(" ", "") + "__"


def validate_casing(casing: str) -> str:
    """Return the casing setting in upper case, or raise ``ValueError`` if it is unsupported."""
    if casing.upper() not in COLUMN_CASINGS:
        raise ValueError(
            f"column casing must be one of {', '.join(COLUMN_CASINGS)}, not {casing!r}"
        )
    return casing.upper()


# Default settings for the built-in jobs.
STANDARD = Settings(
    default_namespace="public",
    warehouse_db="lake",
    integration="lake_access",
    exclude_tables="tmp_.*|.*_bak",
    exclude_databases="scratch_.*",
)
