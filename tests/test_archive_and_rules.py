"""The archive takes each batch once, and purchase rules equal a search through all baskets."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from tests.fixtures import frame
from tests.test_streaming import land_in_pieces
from tillroll.plans import rules
from tillroll.sources import archive, read_table
from tillroll.sources.sinks import new_location
from tillroll.streaming import basket_archive
from pyspark.sql import functions as F


@pytest.fixture
def place(spark):
    return new_location(spark, "archive_test")


def lines(spark, *rows):
    """Basket lines from (transaction, product, quantity, day) with made-up prices."""
    return frame(spark, "basket_lines", [(p, q, 5, 0, True, t, dt.datetime.fromisoformat(d)) for t, p, q, d in rows])


def totals(spark, place):
    return sorted((str(r.month_start), r.lines, r.transactions, r.quantity) for r in basket_archive.monthly_totals(spark, place).collect())


def test_equal_lines_stay_and_repeated_deliveries_add_nothing(spark, place):
    assert totals(spark, place) == []
    first = lines(spark, ("t1", "a", 1, "2021-01-31"), ("t1", "a", 1, "2021-01-31"), ("t2", "b", 2, "2021-02-01"))
    assert basket_archive.archive_lines(first, "one", place)
    assert not basket_archive.archive_lines(first, "one", place)
    assert basket_archive.archive_lines(first.limit(1), "two", place)  # new lines that look like old ones
    assert totals(spark, place) == [("2021-01-01", 3, 1, 3), ("2021-02-01", 1, 1, 2)]
    assert basket_archive.archive_lines(first.limit(0), "empty", place)
    kept = archive.read_archive(spark, place, first.schema).filter("archive_month = '2021-01-01'").drop("archive_month")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, first.filter("txn_id = 't1'").unionByName(first.limit(1)).collect()))


def test_a_stop_before_the_commit_leaves_nothing_behind(spark, place):
    batch = lines(spark, ("t1", "a", 1, "2021-01-31"), ("t2", "b", 2, "2021-02-01"))
    archive.write_batch(batch, F.to_date("start_txn_time"), place)  # stopped here
    assert totals(spark, place) == []
    assert basket_archive.archive_lines(batch, "one", place)
    assert totals(spark, place) == [("2021-01-01", 1, 1, 1), ("2021-02-01", 1, 1, 2)]


def test_two_jobs_with_the_same_batch_count_once(spark, place):
    batch = lines(spark, ("t1", "a", 1, "2021-01-31"))
    attempts = [archive.write_batch(batch, F.to_date("start_txn_time"), place) for _ in range(2)]
    for attempt in attempts:
        archive.commit_batch(spark, "one", attempt, place)
    assert totals(spark, place) == [("2021-01-01", 1, 1, 1)]


def test_stream_archives_late_files(spark, duck):
    folder, pieces = land_in_pieces("basket_lines", 3)
    for path, part in reversed(pieces[1:]):
        pq.write_table(part, path)
    basket_archive.run(spark, folder)
    pq.write_table(pieces[0][1], pieces[0][0])
    basket_archive.run(spark, folder)
    assert_same(basket_archive.run(spark, folder), duck, basket_archive.MONTHLY_TOTALS_SQL)


def search(sold, products, min_support, min_confidence):
    """All rules, by intersecting the transactions of ever larger sets."""
    every = {t for t, _, _ in sold}
    holds = {p: {t for t, q, n in sold if q == p and n >= 1} for p in products}
    enough = lambda found: found and len(found) >= Decimal(min_support) * len(every)
    sets, level = {}, {(p,): holds[p] for p in sorted(holds) if enough(holds[p])}
    while level:
        sets |= level
        level = {(*s, p): both for s, found in level.items() for p in sorted(holds) if p > s[-1] and enough(both := found & holds[p])}
    places = lambda x: x.quantize(Decimal("0.0001"), ROUND_HALF_UP)
    rows = []
    for s, found in sets.items():
        for then in s if len(s) > 1 else ():
            rest, n = tuple(p for p in s if p != then), Decimal(len(found))
            if n >= Decimal(min_confidence) * len(sets[rest]):
                rows.append((",".join(rest), then, len(found), places(n / len(every)), places(n / len(sets[rest])),
                             places(n * len(every) / (len(sets[rest]) * len(holds[then])))))
    return sorted(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rules_equal_a_search(spark, scale):
    sold = [(r.txn_id, r.prod_id, r.qty) for r in read_table(spark, data_dir(scale), "basket_lines").collect()]
    products = [r.product_id for r in read_table(spark, data_dir(scale), "product_details").collect()]
    got = sorted(map(tuple, rules.purchase_rules_job(spark, data_dir(scale)).collect()))
    assert got == search(sold, products, "0.01", "0.3")


def test_rules_of_any_size(spark):
    sold = [(f"t{k}", p, 1) for k in range(5) for p in "abcdef"] + [("t9", "a", 1), ("t8", "a", 0), ("t7", "zz", 3), ("t6", "b", 1), ("t6", "b", 2)]
    products = frame(spark, "product_details", [(p, 1, p, 1, 1, 1, "c", "s", "y") for p in "abcdefg"])
    basket = lines(spark, *[(t, p, q, "2021-01-01") for t, p, q in sold])
    got = sorted(map(tuple, rules.purchase_rules(basket, products, "0.2", "0.9").collect()))
    assert got == search(sold, "abcdefg", "0.2", "0.9") and ("a,b,c,d,e", "f") in {r[:2] for r in got}
    assert rules.purchase_rules(basket.limit(0), products).collect() == []
    assert rules.purchase_rules(basket, products, "1").collect() == []
