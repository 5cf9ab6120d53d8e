"""Session facts and related products against DuckDB; restated revenue against a rebuild after every load; buyer forecasts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickmart.functions import utc_date
from clickmart.operators import analytics, cleaning, next_buyers, related, restatement, rollups
from clickmart.plans import dashboard, segments, warehouse
from clickmart.sources.event_files import parse_event_lines
from clickmart.sources.tables import BRONZE_COLUMNS, BRONZE_SCHEMA, read_event_lines, read_shop_events
from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (warehouse.build_fact_sessions, rollups.FACT_SESSIONS_SQL),
    ],
)
def test_matches_duckdb(spark, job, sql, scale):
    source = os.path.join(data_root(), scale)
    assert_same(job(spark, source), duckdb_result(source, sql))


def test_sessions_add_up_to_user_totals(spark, sf0001):
    events = cleaning.clean_events(read_shop_events(spark, sf0001)).persist()
    sessions = rollups.fact_sessions(events).groupBy("user_id").count()
    users = rollups.user_summary(events).where("total_sessions > 0").select("user_id", "total_sessions")
    assert {tuple(r) for r in sessions.collect()} == {tuple(r) for r in users.collect()}
    events.unpersist()


def _by_rebuilding(export, deliveries, max_events=1000):
    """Daily revenue cleaned and summed anew after every load, and compared with the one before."""

    def report(rows):
        return {r.event_date: (r.revenue, r.orders) for r in analytics.daily_revenue(cleaning.clean_events(rows, max_events)).collect()}

    changes, before = set(), report(export)
    for (day,) in sorted(deliveries.select("loaded_on").distinct().collect()):
        rows = deliveries.where(F.col("loaded_on") <= F.lit(day)).select(*BRONZE_COLUMNS)
        after = report(export.select(*BRONZE_COLUMNS).unionByName(rows))
        for date in before.keys() | after.keys():
            old, new = before.get(date, (0.0, 0)), after.get(date, (0.0, 0))
            if old != new:
                changes.add((day, date, old[0], new[0], old[1], new[1]))
        before = after
    return changes


def test_restated_revenue_equals_rebuilding_after_every_load(spark, sf0001):
    lines = read_event_lines(spark, sf0001)
    days = lines.select(F.col("file_name").alias("source_file"), utc_date("received_at").alias("loaded_on")).distinct()
    deliveries = parse_event_lines(lines).join(days, "source_file").persist()
    expected = _by_rebuilding(read_shop_events(spark, sf0001).persist(), deliveries)
    assert expected
    assert {tuple(r) for r in dashboard.track_restated_revenue(spark, sf0001).collect()} == expected


def test_users_who_become_bots_take_their_revenue_back(spark):
    """Made-up events: user 1 passes the limit of 3 rows by a repeat, user 2 within one load, user 3 never."""

    def event(user, day, price=5.0, kind="purchase", brand="x"):
        time = dt.datetime(2019, 11, day, 12, tzinfo=dt.timezone.utc)
        return (time, kind, 7, None, None, brand, price, user, None)

    first = [event(1, 2), event(1, 3), event(3, 2, 0.1), event(3, 2, 0.2), event(None, 2)]
    later = [
        (event(1, 3, brand=" x "), 5), (event(1, 3), 6), (event(3, 4, 0.3), 6), (event(3, 2, 0.1), 7),
        *[(event(2, 9, p), 6) for p in (1.0, 2.0, 3.0, 4.0)], (event(1, 8), 8),
    ]
    export = spark.createDataFrame(first, BRONZE_SCHEMA)
    schema = StructType([*BRONZE_SCHEMA.fields, StructField("loaded_on", DateType())])
    deliveries = spark.createDataFrame([(*row, dt.date(2019, 12, day)) for row, day in later], schema)
    found = {tuple(r) for r in restatement.restated_revenue(export, deliveries, 3).collect()}
    assert found == _by_rebuilding(export, deliveries, 3)
    assert (dt.date(2019, 12, 6), dt.date(2019, 11, 3), 5.0, 0.0, 1, 0) in found


def _area(pairs):
    """Chance that a buyer ranks above another user, ties counting half."""
    buyers, others = [s for s, b in pairs if b], [s for s, b in pairs if not b]
    return sum((x > y) + (x == y) / 2 for x in buyers for y in others) / (len(buyers) * len(others))


def test_buyer_forecast_ranks_as_well_as_activity(spark):
    source = os.path.join(data_root(), "sf0.1")
    first = dt.date(2019, 11, 24)
    found = {r.user_id: r for r in segments.predict_next_buyers(spark, source).collect()}
    events = cleaning.clean_events(read_shop_events(spark, source))
    users = events.groupBy("user_id").agg(
        F.count_if(F.col("event_date") < F.lit(first)).alias("earlier"),
        F.coalesce(F.bool_or((F.col("event_date") >= F.lit(first)) & (F.col("is_purchase") == 1)), F.lit(False)).alias("bought"),
    )
    known = [r for r in users.collect() if r.earlier]
    assert {r.user_id: r.bought for r in known} == {u: r.bought for u, r in found.items()}
    by_model = _area([(r.probability, r.bought) for r in found.values()])
    assert by_model > _area([(r.earlier, r.bought) for r in known]) - 0.03
    mean, share = (sum(v) / len(found) for v in ([r.probability for r in found.values()], [r.bought for r in found.values()]))
    assert share / 2 < mean < share * 2


def test_buyer_forecast_without_anything_to_learn_from(spark, sf0001):
    events = cleaning.clean_events(read_shop_events(spark, sf0001))
    rows = next_buyers.predict_buyers(events.where("event_date = '2019-11-20'"), dt.date(2019, 11, 24)).collect()
    assert rows and {r.probability for r in rows} == {0.5}
    assert next_buyers.predict_buyers(events.where("false"), dt.date(2019, 11, 24)).count() == 0
