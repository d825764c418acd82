"""Input tables: declared schemas and validated loading."""

from shelfscope.sources.schemas import TABLE_SCHEMAS
from shelfscope.sources.tables import ReportTables, SchemaMismatch, load_report_tables, read_table

__all__ = ["TABLE_SCHEMAS", "ReportTables", "SchemaMismatch", "load_report_tables", "read_table"]
