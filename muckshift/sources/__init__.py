"""Declared schemas, scans and writers for legacy sources and migration targets."""

from muckshift.sources.schemas import LEGACY_SCHEMAS, LEGACY_TABLES
from muckshift.sources.tables import conform, read_jdbc, scan_table, write_jdbc, write_table

__all__ = ["LEGACY_SCHEMAS", "LEGACY_TABLES", "conform", "read_jdbc", "scan_table",
           "write_jdbc", "write_table"]
