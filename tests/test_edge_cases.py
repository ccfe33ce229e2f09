"""Edge cases on small rows built by the tests, checked against brute force or by hand."""

import datetime as dt
import itertools
import random
from collections import Counter


from tillroll.operators import combinations_of_three
from tillroll.plans import retail
from tillroll.plans import subscription as sub
from tests import fixtures as fx

D = dt.date.fromisoformat


def one(df):
    return tuple(df.collect()[0])


def test_triples_equal_brute_force(spark):
    rng = random.Random(7)
    baskets = {f"t{i}": [rng.randrange(12) for _ in range(rng.randrange(0, 19))] for i in range(300)}
    rows = [(t, f"p{p:02d}") for t, items in baskets.items() for p in items]
    df = spark.createDataFrame(rows, "txn string, item string")
    got = Counter(tuple(r[1:]) for r in combinations_of_three(df, "txn", "item").collect())
    want = Counter()
    for items in baskets.values():
        want.update(itertools.combinations(sorted({f"p{p:02d}" for p in items}), 3))
    assert got == want


def _lines(spark, rows):
    return fx.frame(spark, "basket_lines", rows)


def test_retail_dirty_baskets(spark):
    ts = dt.datetime(2021, 1, 1, 10, 0)
    products = fx.frame(spark, "product_details", [
        ("aa", 10, "Alpha", 1, 1, 1, "Cat", "Seg", "S"),
        ("bb", 20, "Beta", 1, 1, 2, "Cat", "Seg", "S"),
        ("cc", 5, "Gamma", 1, 2, 3, "Cat", "Other", "S"),
        ("dd", 7, "Delta", 1, 2, 4, "Cat", "Other", "S"),
    ])
    lines = _lines(spark, [
        ("aa", 1, 10, 10, True, "t1", ts), ("aa", 2, 10, 10, True, "t1", ts),   # product twice in a basket
        ("bb", 1, 20, 10, True, "t1", ts), ("cc", 0, 5, 10, True, "t1", ts),    # zero quantity
        ("aa", 1, 10, 0, None, "t2", ts), ("bb", 1, 20, 0, None, "t2", ts),     # null member flag
        ("cc", 1, 5, 0, None, "t2", ts), ("zz", 3, 1, 0, None, "t2", ts),       # unknown product
        ("dd", 1, 5, 5, False, "t3", ts),
    ])
    pen = {r.product_id: r.penetration for r in retail.penetration(lines, products).collect()}
    assert {k: str(v) for k, v in pen.items()} == {"aa": "0.6667", "bb": "0.6667", "cc": "0.3333", "dd": "0.3333"}
    top = retail.top_combination(lines, products).collect()
    assert [tuple(r) for r in top] == [("Alpha", "Beta", "Gamma", 1)]
    split = {r.member_status: str(r.pct) for r in retail.member_split(lines).collect()}
    assert split == {"Member": "33.3", None: "33.3", "Not a Member": "33.3"}
    assert one(retail.total_revenue(lines)) == (30 + 20 + 0 + 10 + 20 + 5 + 3 + 5,)
    assert str(one(retail.total_discount(lines))[0]) == "5.25"
    share = {r.category_name: str(r.pct) for r in retail.category_share(lines, products).collect()}
    assert share == {"Cat": "96.77"}
    ties = sorted((r.segment_name, r.product_name) for r in retail.segment_top_product(lines, products).collect())
    assert ties == [("Other", "Delta"), ("Other", "Gamma"), ("Seg", "Alpha"), ("Seg", "Beta")]


def test_snapshot_same_day_changes_and_old_plans(spark):
    subs = fx.frame(spark, "subscriptions", [
        (1, 0, D("2019-12-25")), (1, 2, D("2020-01-01")),                     # held since the year before
        (2, 0, D("2020-12-01")), (2, 1, D("2020-12-08")), (2, 3, D("2020-12-08")),  # two changes one day
        (3, 0, D("2021-01-05")),                                              # after the date: absent
        (4, 0, D("2020-06-01")), (4, 4, D("2020-06-08")), (4, 4, D("2020-06-08")),  # repeated row
    ])
    plans = fx.frame(spark, "plans", fx.PLANS)
    got = {r.plan_id: (r.customers, str(r.pct)) for r in sub.plan_snapshot(subs, plans).collect()}
    assert got == {2: (1, "33.3"), 3: (1, "33.3"), 4: (1, "33.3")}


def test_upgrade_buckets_and_churn_window(spark):
    subs = fx.frame(spark, "subscriptions", [
        (1, 0, D("2020-01-01")), (1, 3, D("2020-01-01")),   # day 0
        (2, 0, D("2020-01-01")), (2, 3, D("2020-01-31")),   # day 30
        (3, 0, D("2020-01-01")), (3, 3, D("2020-02-01")),   # day 31
        (4, 0, D("2020-01-01")), (4, 4, D("2020-01-08")),   # churn on day 7
        (5, 0, D("2020-01-01")), (5, 4, D("2020-01-09")),   # churn on day 8
        (6, 2, D("2020-03-01")), (6, 1, D("2020-05-01")),   # a real downgrade
    ])
    hist = {r.bucket: (r.period, r.customers) for r in sub.upgrade_histogram(subs).collect()}
    assert hist == {1: ("0 - 30 days", 2), 2: ("31 - 60 days", 1)}
    assert one(sub.days_to_annual(subs)) == (20,)
    assert one(sub.trial_churn(subs)) == (1, 17)
    assert one(sub.downgrades(subs)) == (1,)


def test_history_order_ignores_input_order(spark):
    rows = [(9, 0, D("2020-12-20")), (9, 1, D("2021-03-27")), (9, 2, D("2020-12-27"))]
    subs = fx.frame(spark, "subscriptions", list(reversed(rows)))
    plans = fx.frame(spark, "plans", fx.PLANS)
    months = [(str(r.start_date), r.months) for r in sub.plan_months(subs, plans).orderBy("start_date").collect()]
    assert months == [("2020-12-20", 0), ("2020-12-27", 3), ("2021-03-27", None)]
    trial = sub.trial_length(subs).collect()
    assert [r.days for r in trial] == [7]


def test_empty_inputs(spark):
    lines = _lines(spark, [])
    assert one(retail.total_quantity(lines)) == (None,)
    assert retail.member_split(lines).count() == 0
    subs = fx.frame(spark, "subscriptions", [])
    assert one(sub.days_to_annual(subs)) == (None,)
    assert one(sub.churn_rate(subs)) == (0, None)
    assert sub.plan_snapshot(subs, fx.frame(spark, "plans", fx.PLANS)).count() == 0


def test_next_event_equals_brute_force_with_a_hot_key(spark):
    from tillroll.operators.sequence import with_next

    rng = random.Random(11)
    rows = set()
    for _ in range(3000):  # one customer holds most of the events
        cust = 1 if rng.random() < 0.6 else rng.randrange(2, 60)
        rows.add((cust, rng.randrange(5), dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(40))))
    df = spark.createDataFrame(sorted(rows), "customer_id long, plan_id int, start_date date")
    got = {
        (r.customer_id, r.plan_id, r.start_date): (r.next_plan_id, r.next_start_date, r.pos)
        for r in with_next(df, "customer_id", "start_date", "plan_id", position="pos").collect()
    }
    want = {}
    by_key = {}
    for c, p, d in rows:
        by_key.setdefault(c, []).append((d, p))
    for c, events in by_key.items():
        events.sort()
        for i, (d, p) in enumerate(events):
            nxt = events[i + 1] if i + 1 < len(events) else (None, None)
            want[(c, p, d)] = (nxt[1], nxt[0], i + 1)
    assert got == want


def test_monthly_revenue_billing_dates(spark):
    subs = fx.frame(spark, "subscriptions", [
        (1, 0, D("2020-01-24")), (1, 1, D("2020-01-31")), (1, 3, D("2020-04-15")),  # monthly then annual
        (2, 2, D("2020-11-10")), (2, 4, D("2020-12-10")),                           # cancels on a bill day
        (3, 1, D("2020-06-01")), (3, 2, D("2020-06-01")),                           # two plans on one day
    ])
    plans = fx.frame(spark, "plans", fx.PLANS)
    got = {str(r.month_start): (r.payments, str(r.revenue)) for r in sub.monthly_revenue(subs, plans).collect()}
    # customer 1: 9.90 on Jan 31, Feb 29, Mar 31, then 199 on Apr 15; customer 2: 19.90 on Nov 10 only;
    # customer 3: the basic plan ends the day it starts, pro bills 1 Jun to 1 Dec
    want = {"2020-01-01": (1, "9.90"), "2020-02-01": (1, "9.90"), "2020-03-01": (1, "9.90"),
            "2020-04-01": (1, "199.00"), "2020-11-01": (2, "39.80")}
    for m in ("06", "07", "08", "09", "10", "12"):
        want[f"2020-{m}-01"] = (1, "19.90")
    assert got == want
