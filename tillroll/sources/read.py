"""Read raw tables with their declared schemas.

A table is stored as Parquet under ``<data_dir>/<name>.parquet`` (a file or a
folder of part files).  Reading checks the stored schema against the declared
one and fails on a missing column or a different type, so a changed upstream
export stops the job instead of silently producing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """The stored table does not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` projected to the declared columns, or raise SchemaMismatch."""
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([field.name for field in declared.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table, schema-checked.

    Parquet footers carry the schema, so the check costs no data scan; the
    projection lets Catalyst prune columns and push filters into the scan.
    """
    return check_schema(spark.read.parquet(table_path(data_dir, name)), name)


def stream_glob(name: str) -> str:
    """File names of a table in a landing folder: ``<name>.parquet`` and ``<name>-*.parquet``."""
    return f"{name}{{,-*}}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system it names."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(found)


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw table with its declared schema.

    The table is either a folder ``<name>.parquet`` that part files land in, or
    files ``<name>.parquet`` and ``<name>-<suffix>.parquet`` in ``data_dir``.
    New files are picked up as they arrive, all that are there in one batch
    unless ``max_files_per_trigger`` says otherwise; the file source records the
    files it has processed in the query checkpoint, so a restarted query never
    reads a committed file twice.
    """
    stream = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, table_path(data_dir, name)):
        return stream.parquet(table_path(data_dir, name))
    return stream.option("pathGlobFilter", stream_glob(name)).parquet(data_dir)
