"""Source tables: schemas, reading, curated loads and view publishing."""

from waferline.sources.schemas import SCHEMAS, TABLE_NAMES
from waferline.sources.tables import Tables, publish_view, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "Tables", "publish_view", "read_table"]
