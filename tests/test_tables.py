"""Loads and saved tables: declared schemas enforced, reruns replace instead of appending."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillroll.plans import delivery, loyalty
from tillroll.sources import output_root, publish_table, read_table, sinks
from tillroll.sources.read import SchemaMismatch
from tests.conftest import data_dir


def test_load_reports_rows_and_rerun_does_not_double(spark):
    first = {r.table_name: r.rows for r in loyalty.load(spark, data_dir()).collect()}
    again = {r.table_name: r.rows for r in loyalty.load(spark, data_dir()).collect()}
    raw = {n: read_table(spark, data_dir(), n).count() for n in ("diner_sales", "menu", "members")}
    assert first == again == raw
    assert spark.table("tillroll.diner_sales").count() == raw["diner_sales"]


def test_read_fails_on_changed_type_or_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="bad-tables-")
    # made-up tables with a wrong type and a missing column
    pq.write_table(pa.table({"product_id": ["1"], "product_name": ["x"], "price": [1]}),
                   os.path.join(folder, "menu.parquet"))
    pq.write_table(pa.table({"customer_id": ["A"]}), os.path.join(folder, "members.parquet"))
    with pytest.raises(SchemaMismatch, match="product_id is string"):
        read_table(spark, folder, "menu")
    with pytest.raises(SchemaMismatch, match="missing column join_date"):
        read_table(spark, folder, "members")


def test_publish_replaces_and_keeps_reading_consistent(spark):
    df = spark.range(5).withColumnRenamed("id", "n")
    publish_table(df, "scratch_numbers")
    publish_table(df.filter("n < 2"), "scratch_numbers")
    assert sorted(r.n for r in spark.table("tillroll.scratch_numbers").collect()) == [0, 1]


def test_shift_writes_a_new_table_from_the_original(spark):
    once = {r.runner_id: r.registration_date for r in delivery.shift_registration_job(spark, data_dir()).collect()}
    twice = {r.runner_id: r.registration_date for r in delivery.shift_registration_job(spark, data_dir()).collect()}
    assert once == twice  # always shifted from the input, never from its own output


def test_menu_upsert_is_idempotent(spark):
    a = sorted(tuple(r.toppings) + (r.pizza_id,) for r in delivery.add_product_job(spark, data_dir()).collect())
    b = sorted(tuple(r.toppings) + (r.pizza_id,) for r in delivery.add_product_job(spark, data_dir()).collect())
    assert a == b and len(a) == 3


@pytest.fixture
def plain_cluster(spark, monkeypatch, tmp_path):
    """The session as it looks on a cluster where nobody named a warehouse; returns Spark's default for it."""
    monkeypatch.chdir(tmp_path)
    default, get = f"file:{tmp_path}/spark-warehouse", type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get",
                        lambda self, key, *other: default if key == "spark.sql.warehouse.dir" else get(self, key, *other))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    return default


def test_default_warehouse_serves_a_cluster_that_shares_it(spark, plain_cluster):
    assert output_root(spark) == plain_cluster
    assert delivery.clean_runs_job(spark, data_dir()).count() == read_table(spark, data_dir(), "runner_orders").count()


def test_tables_go_to_the_shared_checkpoint_folder_where_the_warehouse_is_not_shared(spark, plain_cluster, monkeypatch):
    monkeypatch.setattr(sinks, "seen_everywhere", lambda spark, folder: False)
    assert output_root(spark) == spark.conf.get("spark.checkpoint.dir")
    get = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, *other: None if key == "spark.checkpoint.dir" else get(self, key, *other))
    with pytest.raises(ValueError, match="all machines share"):
        output_root(spark)


def test_database_folder_is_beside_its_tables(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sinks, "DATABASE", "tillroll_elsewhere")
    assert publish_table(spark.range(3), "numbers", f"file:{tmp_path}").count() == 3
    assert spark.catalog.getDatabase("tillroll_elsewhere").locationUri == f"file:{tmp_path}/tillroll_elsewhere.db"
