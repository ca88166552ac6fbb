"""Readers and writers: raw export tables, workbooks, delimited files, table store."""

from cardmart.sources.tables import RawExports, TableStore, read_table

__all__ = ["RawExports", "TableStore", "read_table"]
