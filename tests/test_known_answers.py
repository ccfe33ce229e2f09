"""Analyses on small hand-written tables whose answers were worked out by hand."""

import decimal

import pytest

from tillroll.plans import delivery as dl
from tillroll.plans import loyalty as ly
from tests import fixtures as fx


def as_dict(df, value_cols=1):
    rows = df.collect()
    if value_cols == 1:
        return {r[0]: r[1] for r in rows}
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.fixture(scope="module")
def diner(spark):
    return (fx.frame(spark, "diner_sales", fx.DINER_SALES), fx.frame(spark, "menu", fx.MENU),
            fx.frame(spark, "members", fx.MEMBERS))


@pytest.fixture(scope="module")
def pizza(spark):
    items = dl.clean_items(fx.frame(spark, "customer_orders", fx.CUSTOMER_ORDERS))
    runs = dl.clean_runs(fx.frame(spark, "runner_orders", fx.RUNNER_ORDERS))
    return (items, runs, fx.frame(spark, "pizza_menu", fx.PIZZA_MENU),
            fx.frame(spark, "pizza_toppings", fx.PIZZA_TOPPINGS), fx.frame(spark, "runners", fx.RUNNERS))


def test_loyalty_spend_visits_points(diner):
    sales, menu, members = diner
    assert as_dict(ly.total_spend(sales, menu)) == {"A": 76, "B": 74, "C": 36}
    assert as_dict(ly.visit_days(sales)) == {"A": 4, "B": 6, "C": 2}
    assert as_dict(ly.points(sales, menu)) == {"A": 860, "B": 940, "C": 360}
    assert as_dict(ly.promo_points(sales, menu, members)) == {"A": 1370, "B": 820}


def test_loyalty_favourites_keep_ties(diner):
    sales, menu, _ = diner
    got = sorted(tuple(r) for r in ly.favourite_items(sales, menu).collect())
    assert got == [("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2), ("C", "ramen", 3)]


def test_loyalty_around_join_date(diner):
    sales, menu, members = diner
    before = sorted((r.customer_id, r.product_name) for r in ly.last_before_join(sales, menu, members).collect())
    assert before == [("A", "curry"), ("A", "sushi"), ("B", "sushi")]
    after = sorted((r.customer_id, r.product_name) for r in ly.first_after_join(sales, menu, members).collect())
    assert after == [("A", "curry"), ("B", "sushi")]
    totals = as_dict(ly.pre_join_totals(sales, menu, members), 3)
    assert totals == {"A": (2, 2, 25), "B": (2, 3, 40)}
    first = sorted((r.customer_id, r.product_name) for r in ly.first_items(sales, menu).collect())
    assert first == [("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen")]


def test_loyalty_ranking_only_members(diner):
    sales, menu, members = diner
    rows = ly.member_ranking(sales, menu, members).collect()
    assert len(rows) == 15
    a = sorted((str(r.order_date), r.ranking) for r in rows if r.customer_id == "A" and r.member == "Y")
    assert a == [("2021-01-07", 1), ("2021-01-10", 2), ("2021-01-11", 3), ("2021-01-11", 3)]
    assert all(r.ranking is None for r in rows if r.member == "N")


def test_delivery_rates_and_revenue(pizza):
    items, runs, menu, toppings, _ = pizza
    assert as_dict(dl.success_rate(runs)) == {1: 100, 2: 75, 3: 50}
    assert dl.revenue(items, runs).collect()[0][0] == 138
    assert tuple(dl.revenue_with_extras(items, runs).collect()[0]) == (144, 142)
    net = dl.net_revenue(items, runs).collect()[0]
    assert (net.net_by_minute, net.net_by_km) == (decimal.Decimal("82.80"), decimal.Decimal("94.44"))


def test_delivery_waits_weighted_two_ways(pizza):
    items, runs, *_ = pizza
    got = as_dict(dl.pickup_wait(items, runs), 2)
    D = decimal.Decimal
    assert got == {1: (D("940.67"), D("859.75")), 2: (D("1423.20"), D("1200.67")), 3: (D("628.00"), D("628.00"))}
    sizes = {r.items: r.avg_hms for r in dl.prep_time_by_size(items, runs).collect()}
    assert sizes == {1: "00:12:21", 2: "00:18:23", 3: "00:29:17"}


def test_delivery_ingredient_usage(pizza):
    items, runs, menu, toppings, _ = pizza
    got = {r.topping_name: r.quantity for r in dl.ingredient_usage(items, runs, menu, toppings).collect()}
    assert got == {"Bacon": 12, "Mushrooms": 11, "Cheese": 10, "Beef": 9, "Chicken": 9, "Pepperoni": 9,
                   "Salami": 9, "BBQ Sauce": 8, "Onions": 3, "Peppers": 3, "Tomatoes": 3, "Tomato Sauce": 3}


def test_delivery_labels_and_ingredients_per_item(pizza):
    items, runs, menu, toppings, _ = pizza
    labels = sorted(r.label for r in dl.item_labels(items, menu, toppings).filter("order_id = 10").collect())
    assert labels == ["Meatlovers", "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese"]
    ing = sorted(r.ingredients for r in dl.ingredient_list(items, menu, toppings).filter("order_id = 10").collect())
    assert ing == ["Meatlovers: 2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami",
                   "Meatlovers: Bacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami"]


def test_delivery_cleaning_spellings(spark):
    # made-up raw records covering the spellings of units and missing values
    raw = fx.frame(spark, "runner_orders", [
        (1, 7, " 2020-01-01 10:00:00 ", " 5.5 km ", "10 MINS", " null "),
        (2, 7, "2020-13-45 10:00:00", "7KM", "9", "NULL"),
        (3, 8, "", "null", "null", "Customer Cancellation"),
        (4, 8, None, "100", "100 minutes", ""),
    ])
    got = {r.order_id: r for r in dl.clean_runs(raw).collect()}
    assert str(got[1].pickup_time) == "2020-01-01 10:00:00" and got[1].distance == decimal.Decimal("5.50")
    assert got[1].duration == 10 and got[1].cancellation is None
    assert got[2].pickup_time is None and got[2].distance == 7 and got[2].cancellation is None
    assert got[3].distance is None and got[3].duration is None and got[3].cancellation == "Customer Cancellation"
    assert dl.duration_range(dl.clean_runs(raw)).collect()[0][0] == 91
    assert as_dict(dl.success_rate(dl.clean_runs(raw))) == {7: 100, 8: 50}


def test_delivery_id_lists_any_length(spark):
    raw = fx.frame(spark, "customer_orders", [
        (1, 1, 1, "1,5", " 3 , 7", None),
        (1, 1, 1, "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12", "NULL", None),
        (2, 1, None, None, " ", None),
    ])
    got = [(r.exclusions, r.extras) for r in dl.clean_items(raw).collect()]
    assert got == [([1, 5], [3, 7]), (list(range(1, 13)), []), ([], [])]


def test_weekly_signups_no_cap(spark):
    runners = fx.frame(spark, "runners", [
        (1, fx.D("2021-01-01")), (2, fx.D("2021-01-22")), (3, fx.D("2020-12-30")), (4, fx.D("2021-03-31")),
    ])
    got = as_dict(dl.weekly_signups(runners))
    assert got == {1: 1, 4: 1, 0: 1, 13: 1}


@pytest.fixture(scope="module")
def streaming_service(spark):
    return fx.frame(spark, "subscriptions", fx.SUBSCRIPTIONS), fx.frame(spark, "plans", fx.PLANS)


def test_subscription_journeys(streaming_service):
    from tillroll.plans import subscription as sub

    subs, plans = streaming_service
    assert {r.days for r in sub.trial_length(subs).collect()} == {7}
    months = [r.months for r in sub.plan_months(subs, plans, customer_ids=[19]).orderBy("start_date").collect()]
    assert months == [0, 2, None]
    steps = [(r.step, r.plan_name) for r in sub.journey(subs, plans, customer_ids=[13]).orderBy("step").collect()]
    assert steps == [(1, "trial"), (2, "basic monthly"), (3, "pro monthly")]


def test_subscription_rates_and_snapshot(streaming_service):
    from tillroll.plans import subscription as sub

    subs, plans = streaming_service
    D = decimal.Decimal
    assert tuple(sub.churn_rate(subs).collect()[0]) == (2, D("25.0"))
    assert tuple(sub.trial_churn(subs).collect()[0]) == (1, 13)
    mix = {r.next_plan_id: (r.customers, r.pct) for r in sub.post_trial_mix(subs).collect()}
    assert mix == {1: (3, D("37.5")), 2: (3, D("37.5")), 3: (1, D("12.5")), 4: (1, D("12.5"))}
    snap = {r.plan_id: (r.customers, r.pct) for r in sub.plan_snapshot(subs, plans).collect()}
    assert snap == {1: (2, D("25.0")), 2: (1, D("12.5")), 3: (3, D("37.5")), 4: (2, D("25.0"))}
    assert sub.days_to_annual(subs).collect()[0][0] == 73
    hist = {r.bucket: (r.period, r.customers) for r in sub.upgrade_histogram(subs).collect()}
    assert hist == {1: ("0 - 30 days", 1), 3: ("61 - 90 days", 1), 5: ("121 - 150 days", 1)}
    assert sub.annual_upgrades(subs).collect()[0][0] == 3
