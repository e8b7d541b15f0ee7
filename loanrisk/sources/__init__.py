"""Reading and writing warehouse tables and raw feeds."""

from loanrisk.sources.tables import read_table, table_path, write_table

__all__ = ["read_table", "table_path", "write_table"]
