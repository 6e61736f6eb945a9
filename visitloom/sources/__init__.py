"""Source table schemas and the readers that enforce them."""

from visitloom.sources.schemas import SchemaError
from visitloom.sources.warehouse import Source, Warehouse, read_table

__all__ = ["SchemaError", "Source", "Warehouse", "read_table"]
