"""Reading and landing raw extracts, stored tables and SQL views."""

from revspan.sources.raw import (
    RAW_COLUMNS, RawTables, raw_schema, read_raw_tables, read_raw_csv, write_raw_csv,
    land_raw_extracts, load_audit,
)
from revspan.sources.tables import TableStore, open_store, storage_root
from revspan.sources.views import publish_views, publish_staging_views, table_preview

__all__ = [
    "RAW_COLUMNS", "RawTables", "raw_schema", "read_raw_tables", "read_raw_csv", "write_raw_csv",
    "land_raw_extracts", "load_audit", "TableStore", "open_store", "storage_root",
    "publish_views", "publish_staging_views", "table_preview",
]
