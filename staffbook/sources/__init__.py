"""Declared schemas, table loaders, snapshot sinks and the job workspace."""

from staffbook.sources.schemas import SCHEMAS
from staffbook.sources.tables import Db, load, table_path

__all__ = ["SCHEMAS", "Db", "load", "table_path"]
