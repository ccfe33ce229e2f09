"""Write result tables so that reruns and restarts never double rows.

Each write goes to a fresh folder ``<root>/<database>/<table>/run-<id>``;
only when the write has committed is the catalog table pointed at it
(``ALTER TABLE ... SET LOCATION``).  A job that dies half way leaves an
unreferenced folder and the previous copy stays visible, and a rerun replaces
the table instead of appending to it.  Nothing is deleted: older copies are
left for the operator's retention policy.

The root comes from the session: ``tillroll.output.dir`` if set, otherwise
``spark.sql.warehouse.dir``.  On a cluster both must name shared storage.
Spark's default warehouse is a folder below the one the job starts in: it is
used if it can be written and all machines see it, otherwise tables go to
``spark.checkpoint.dir``, and without that setting the job is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DATABASE = "tillroll"


def writable(folder: str) -> bool:
    """Whether this machine can put files into ``folder``, which is made if it is missing."""
    try:
        os.makedirs(folder, exist_ok=True)
        with tempfile.TemporaryDirectory(dir=folder):
            return True
    except OSError:
        return False


def seen_everywhere(spark: SparkSession, folder: str) -> bool:
    """Whether all workers see what this machine puts into ``folder``."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    with tempfile.TemporaryDirectory(dir=folder) as mark:
        return all(spark.sparkContext.parallelize(range(tasks), tasks).map(lambda _: os.path.isdir(mark)).collect())


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("tillroll.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        default = f"{os.getcwd()}/spark-warehouse"
        one_machine = spark.sparkContext.master.startswith("local")
        if (root.removeprefix("file:").rstrip("/") == default
                and not (writable(default) and (one_machine or seen_everywhere(spark, default)))):
            root = spark.conf.get("spark.checkpoint.dir", None)
            if not root:
                raise ValueError("set tillroll.output.dir or spark.sql.warehouse.dir to a folder that all machines share and can write")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    root = (root or output_root(spark)).rstrip("/")
    return f"{root}/{DATABASE}/{name}/run-{uuid.uuid4().hex}"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def point_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Make catalog table ``tillroll.<name>`` read the Parquet at ``location``."""
    qualified = f"{_quote(DATABASE)}.{_quote(name)}"
    loc = location.replace("'", "\\'")
    # The warehouse may be a folder that can't be written, so the database's own folder is beside its tables.
    home = loc.rsplit(f"/{DATABASE}/", 1)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(DATABASE)} LOCATION '{home}/{DATABASE}.db'")
    if spark.catalog.tableExists(f"{DATABASE}.{name}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{loc}'")
        spark.catalog.refreshTable(f"{DATABASE}.{name}")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{loc}'")
    return spark.table(f"{DATABASE}.{name}")


def publish_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as a new copy of table ``name`` and return the table."""
    spark = df.sparkSession
    location = new_location(spark, name, root)
    df.write.mode("errorifexists").parquet(location)
    return point_table(spark, name, location)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared scratch storage and read back, so that what follows never recomputes it.

    The folder is ``spark.checkpoint.dir`` if the session names one, otherwise the output root.
    """
    spark = df.sparkSession
    location = new_location(spark, name, spark.conf.get("spark.checkpoint.dir", None))
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
