"""Small hand-made event tables pinning the cleaning, rollup and KPI rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmart.operators import analytics, cleaning, rollups, scoring
from clickmart.sources.tables import BRONZE_COLUMNS, BRONZE_SCHEMA


def _t(day: int, hh: int, mm: int = 0) -> dt.datetime:
    return dt.datetime(2019, 11, day, hh, mm, tzinfo=dt.timezone.utc)


# Made-up events: three ordinary users, one user with five identical rows, and defective copies.
BASE = (_t(1, 10), "view", 10, 7, "a.b.c", "acme", 100.0, 1, "s1")
ROWS = [
    BASE,
    (_t(1, 10), "view", 10, 7, "a.b.c", " acme ", 100.0, 1, "s1"),
    (_t(2, 11), "cart", 10, 7, "a.b.c", "acme", 100.0, 1, "s2"),
    (_t(3, 12), "purchase", 10, 7, "a.b.c", None, 90.0, 1, "s2"),
    (_t(5, 9), "purchase", 20, 7, None, "", 10.0, 2, None),
    (_t(28, 9), "view", 20, 7, None, "", 12.0, 2, "s3"),
    (_t(30, 23, 59), "view", 30, 7, "kids", "zed", 5.0, 3, "s4"),
] + [(_t(10, 0), "view", 10, 7, "a.b.c", "acme", 100.0, 4, "s5")] * 5 + [
    (BASE[0], "view", 10, 7, "a.b.c", "acme", 100.0, None, "s1"),
    (BASE[0], "view", None, 7, "a.b.c", "acme", 100.0, 1, "s1"),
    (None, "view", 10, 7, "a.b.c", "acme", 100.0, 1, "s1"),
    (BASE[0], "view", 10, 7, "a.b.c", "acme", 0.0, 1, "s1"),
    (BASE[0], "view", 10, 7, "a.b.c", "acme", None, 1, "s1"),
    (BASE[0], "remove_from_cart", 10, 7, "a.b.c", "acme", 100.0, 1, "s1"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, BRONZE_SCHEMA)


@pytest.fixture(scope="module")
def events(raw):
    return cleaning.clean_events(raw, max_events=4).persist()


def test_counts_through_cleaning(raw, events):
    valid = cleaning.filter_valid_events(cleaning.normalize_attributes(raw))
    assert raw.count() == 18
    assert valid.count() == 12
    bots = cleaning.detect_bots(valid, 4).collect()
    assert [(r.user_id, r.valid_events) for r in bots] == [(4, 5)]
    assert cleaning.remove_bots(valid, cleaning.detect_bots(valid, 4)).count() == 7
    assert events.count() == 6


def test_time_parts_and_levels(events):
    rows = {(r.event_type, r.user_id, r.product_id): r for r in events.collect()}
    assert rows[("view", 1, 10)].event_dow == 5
    assert rows[("cart", 1, 10)].event_dow == 6 and rows[("cart", 1, 10)].is_weekend
    assert rows[("purchase", 1, 10)].event_dow == 0
    assert (rows[("view", 1, 10)].category_level1, rows[("view", 1, 10)].category_level2) == ("a", "b")
    assert (rows[("purchase", 2, 20)].category_level1, rows[("purchase", 2, 20)].category_level2) == ("Unknown", "")
    assert (rows[("view", 3, 30)].category_level1, rows[("view", 3, 30)].category_level2) == ("kids", "")
    assert rows[("view", 3, 30)].event_month == dt.datetime(2019, 11, 1)


def test_products_and_users(events):
    products = {r.product_id: r for r in rollups.product_summary(events).collect()}
    assert products[10].brand == "acme" and (products[10].min_price, products[10].max_price) == (90.0, 100.0)
    assert products[20].brand == "Unknown" and products[20].avg_price == 11.0
    features = {r.user_id: r for r in rollups.customer_features(events, "2019-11-30").collect()}
    expect = {1: (3, 2, 90.0, 1.0, 1.0, 27), 2: (2, 1, 10.0, 0.0, 0.0, 2), 3: (1, 1, 0.0, 0.0, 0.0, 0)}
    for uid, (days, sessions, spend, v2c, c2p, recency) in expect.items():
        f = features[uid]
        assert (f.active_days, f.total_sessions, f.total_spent, f.view_to_cart_rate, f.cart_to_purchase_rate,
                f.recency_days) == (days, sessions, spend, v2c, c2p, recency)
    segments = {r.user_id: r.buyer_segment for r in rollups.dim_user(rollups.user_summary(events)).collect()}
    assert segments == {1: "Occasional Buyer", 2: "Occasional Buyer", 3: "Viewer Only"}


def test_briefing_lists_every_section_in_order(spark, events):
    groups = spark.createDataFrame([(1, "loyal"), (2, "new"), (3, "loyal")], "user_id long, cluster_label string")
    told = {(r.section, r.position): (r.label, r.value) for r in analytics.business_briefing(events, groups).collect()}
    assert told == {
        ("summary", 1): ("revenue", 100.0), ("summary", 2): ("users", 3.0), ("summary", 3): ("orders", 2.0), ("summary", 4): ("aov", 50.0),
        ("top_brands", 1): ("acme", 0.0), ("top_brands", 2): ("zed", 0.0),
        ("top_categories", 1): ("a", 1.0), ("top_categories", 2): ("kids", 0.0),
        ("clusters", 1): ("loyal", 2.0), ("clusters", 2): ("new", 1.0),
    }


def test_kpis_without_sales(spark, events):
    none = events.where(F.col("is_purchase") == 0)
    k = analytics.headline_kpis(none).first()
    assert k.revenue is None and k.purchases == 0
    assert analytics.summary_kpis(none).first().aov is None


def test_buyer_segment_bounds(spark):
    df = spark.createDataFrame([(p,) for p in (0, 1, 2, 3, 9, 10)], "total_purchases long")
    got = [r[0] for r in df.select(rollups.buyer_segment()).collect()]
    assert got == ["Viewer Only", "Occasional Buyer", "Occasional Buyer", "Regular Buyer", "Regular Buyer", "Heavy Buyer"]


def test_calendar(spark):
    cal = rollups.dim_date(spark).orderBy("date_id").collect()
    assert len(cal) == 30 and sum(r.is_weekend for r in cal) == 9
    assert (cal[0].date_id, cal[0].day_name, cal[0].month_name) == (20191101, "Friday", "November")


def test_recency_quintiles_with_repeated_edges(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate([0, 0, 0, 0, 0, 0, 1, 2, 3, 4])], "user_id long, recency_days int")
    got = [r.R_score for r in scoring.recency_score(df).orderBy("user_id").collect()]
    assert got == [5, 5, 5, 5, 5, 5, 2, 2, 1, 1]


def test_rank_quintiles(spark):
    df = spark.createDataFrame([(i, i, float(i)) for i in range(1, 8)], "user_id long, frequency long, monetary double")
    got = [r.F_score for r in scoring.rank_scores(df).orderBy("user_id").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]
    one = spark.createDataFrame([(1, 3, 5.0)], "user_id long, frequency long, monetary double")
    assert scoring.rank_scores(one).first().F_score == 1


def test_rfm_segment_counts(spark):
    triples = [(i, r, f, m) for i, (r, f, m) in enumerate((r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6))]
    df = spark.createDataFrame(triples, "user_id long, R_score int, F_score int, M_score int")
    counts = {r.rfm_segment: r["count"] for r in scoring.rfm_segments(df).groupBy("rfm_segment").count().collect()}
    assert counts == {"Champions": 8, "Loyal Customers": 37, "New Customers": 20, "At Risk": 18, "Lost": 20, "Potential": 22}


def test_rows_are_dealt_by_user_before_repeats_are_looked_for(spark):
    values = "timestamp'2019-11-02 10:00:00', 'view', 1L, 2L, 'a.b', 'x', 1.5D, 7L, 's'"
    rows = spark.sql(f"select * from values ({values}), ({values})").toDF(*BRONZE_COLUMNS)
    found = cleaning.dedupe_events(rows)
    dealt, held = found._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "HashAggregate" in dealt and "HashAggregate" not in held
    assert found.count() == 1


def test_more_rows_make_more_partitions_to_compare(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_PARTITION", 2)
    rows = spark.range(60).selectExpr(
        "timestamp'2019-11-02 10:00:00'", "'view'", "1L", "2L", "'a.b'", "'x'", "1.5D", "id % 30", "'s'"
    ).toDF(*BRONZE_COLUMNS)
    found = cleaning.dedupe_events(rows)
    assert found.rdd.getNumPartitions() == 30
    assert found.count() == 30
