"""Typed readers and writers for the distributor's raw and warehouse tables."""
from furrow.sources.tables import (
    SCHEMAS,
    DIMENSIONS,
    FACTS,
    read_table,
    write_table,
    write_tables,
    export_results,
    Tables,
)

__all__ = [ "SCHEMAS", "DIMENSIONS", "FACTS", "read_table", "write_table", "write_tables", "export_results", "Tables"]
