"""Where a streaming job keeps its checkpoint and output.

Locations are derived from the output root, the library version and a
digest of the source folder, so the same job over two different sources
never shares progress, a rerun over the same source resumes where the last
run stopped, and a new release whose state layout changed starts afresh
instead of failing on an old checkpoint.
"""

from __future__ import annotations

import hashlib
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tillroll import __version__
from tillroll.sources.sinks import DATABASE, output_root


def stream_home(spark: SparkSession, job: str, source: str, root: str | None = None) -> str:
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/{DATABASE}/streams/{job}/v{__version__}/{digest}"


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _path(uri: str) -> str:
    return urlparse(uri).path if uri.startswith("file:") else uri


def previous_table(spark: SparkSession, name: str, home: str) -> DataFrame | None:
    """Catalog table ``tillroll.<name>`` if it was last published by the stream living in ``home``."""
    qualified = f"{DATABASE}.{name}"
    if not spark.catalog.tableExists(qualified):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    location = next((r.data_type for r in rows if r.col_name == "Location"), "")
    if not _path(location).startswith(_path(home) + "/"):
        return None
    return spark.table(qualified)
