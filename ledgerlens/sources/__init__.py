"""Table schemas, readers and typed table creation."""

from ledgerlens.sources.schemas import (
    EMPLOYEES, INTERNET_SALES, PRODUCTS, PROSPECTIVE_BUYERS, USERS, schema_for)
from ledgerlens.sources.tables import read_table, table_path

__all__ = ["EMPLOYEES", "INTERNET_SALES", "PRODUCTS", "PROSPECTIVE_BUYERS", "USERS",
           "schema_for", "read_table", "table_path"]
