"""Readers of the landed data: folder listing, register files, postal lookup, posts."""
from ledgerlens.sources.postal import postal_lookup, read_postal_file
from ledgerlens.sources.register import (
    REGISTER_SCHEMA,
    accepted_versions,
    read_contributions,
    read_register_files,
    validate_snapshots,
)

__all__ = [
    "postal_lookup",
    "read_postal_file",
    "REGISTER_SCHEMA",
    "accepted_versions",
    "read_contributions",
    "read_register_files",
    "validate_snapshots",
]
