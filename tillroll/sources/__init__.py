"""Typed readers and table writers for the raw source tables."""

from tillroll.sources.read import read_table, read_stream
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.sinks import output_root, publish_table

__all__ = ["SCHEMAS", "output_root", "publish_table", "read_stream", "read_table"]
