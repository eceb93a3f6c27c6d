"""Raw deliveries: declared schemas, readers and catalog registration."""

from paddock.sources.schemas import RAW_SCHEMAS, raw_schema
from paddock.sources.raw import RawFeed, deliveries, last_delivery

__all__ = ["RAW_SCHEMAS", "raw_schema", "RawFeed", "deliveries", "last_delivery"]
