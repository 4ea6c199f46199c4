"""Sources: typed loading of the operational tables and per-run snapshots."""

from prognos.sources.tables import SchemaMismatch, Tables, load_table, load_tables

__all__ = ["SchemaMismatch", "Tables", "load_table", "load_tables"]
