"""Reading the raw tables and writing job outputs."""

from paytables.sources.store import TableStore, WriteRefused
from paytables.sources.tables import adopt_tables, read_table, read_tables, stream_table, table_path

__all__ = [
    "TableStore",
    "WriteRefused",
    "adopt_tables",
    "read_table",
    "read_tables",
    "stream_table",
    "table_path",
]
