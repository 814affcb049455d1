"""Table sources: declared schemas and readers for the freight extract."""

from haulage.sources.schemas import SCHEMAS
from haulage.sources.tables import Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
