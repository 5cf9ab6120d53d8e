"""Late rows in the revenue stream, quoted CSV fields, constant features, rewritten tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickmart.operators import clustering
from clickmart.plans import dashboard, ingest, segments, warehouse
from clickmart.plans.inputs import silver_events
from clickmart.sources import event_files
from clickmart.sources.warehouse import Warehouse

from tests.conftest import data_root


def test_quoted_fields_of_any_length(spark):
    long_name = "x" * 1_000_000
    texts = [  # lines made up for the test
        '2019-11-07 11:19:55 UTC,view,"",12,"","a ""b"", c",1.5,7,s',
        f'2019-11-07 11:19:55 UTC,view,5,12,,"{long_name}",1.5,7,s',
        ",view,5,12,,,1.5,7,",
        '2019-11-07 11:19:55 UTC,view,5,12,,"open,1.5,7,s',
    ]
    lines = spark.createDataFrame([(i, "f", None, i, t) for i, t in enumerate(texts)], "line_id long, file_name string, received_at timestamp, line_no int, line_text string")
    rows = {r.source_line: r for r in event_files.parse_event_lines(lines).collect()}
    assert (rows[0].product_id, rows[0].category_code, rows[0].brand) == (None, None, 'a "b", c')
    assert rows[1].brand == long_name and rows[2].event_time is None and rows[2].event_type == "view"
    assert [(r.line_id, r.reason) for r in event_files.quarantine_event_lines(lines).collect()] == [(3, "field_count")]


def test_constant_feature_scores_zero(spark):
    rows = spark.range(1000).repartition(7).select(F.col("id").alias("user_id"), F.lit(0.3333).alias("x"))
    assert clustering.standardize_features(rows, cols=["x"]).where("x != 0").count() == 0


def test_build_replaces_its_table(spark, tmp_path):
    source, root = os.path.join(data_root(), "sf0.001"), str(tmp_path / "warehouse")
    first = warehouse.build_silver_users(spark, source, root).count()
    warehouse.build_dim_user(spark, source, root)
    assert warehouse.build_silver_users(spark, source, root).count() == first
    published = Warehouse(spark, root)
    assert set(published.current()) == {"silver_users", "dim_user"} and published.table("silver_users").count() == first


def test_jobs_read_a_published_warehouse(spark, tmp_path, sf0001):
    root = str(tmp_path / "warehouse")
    for build in (warehouse.build_silver_events, warehouse.build_silver_products, warehouse.build_silver_users, warehouse.build_customer_features):
        build(spark, sf0001, root)
    for job in (dashboard.daily_revenue, dashboard.view_only_share, dashboard.top_product_overlap, segments.rfm_distribution):
        assert sorted(map(tuple, job(spark, root).collect())) == sorted(map(tuple, job(spark, sf0001).collect()))
    assert "shop_events" not in "".join(dashboard.daily_revenue(spark, root).inputFiles())


def test_full_build_has_a_calendar_row_for_every_event(spark, tmp_path, sf0001):
    root = str(tmp_path / "warehouse")
    counts = {r.table_name: r.row_count for r in ingest.build_warehouse(spark, sf0001, root).collect()}
    built = Warehouse(spark, root)
    days = {r.date_id for r in built.table("dim_date").collect()}
    assert {r.date_id for r in built.table("fact_events").select("date_id").distinct().collect()} <= days
    first, last = built.table("silver_events").agg(F.min("event_date"), F.max("event_date")).first()
    assert counts["dim_date"] == len(days) == (last - first).days + 1


def test_key_tests_cover_the_calendar_of_the_events(spark, sf0001):
    events = warehouse.silver_events(spark, sf0001)
    tested = warehouse._keyed_tables(events)["dim_date"]
    assert tested.count() == warehouse.build_dim_date(spark, sf0001).count()


def test_short_bot_list_leaves_the_events_in_place(spark, sf0001):
    """Even where the events themselves are far too large to be broadcast or estimated small."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        plan = warehouse.remove_bots(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_segment_migration_adds_up_to_the_segments(spark, sf0001):
    moved = segments.track_segment_migration(spark, sf0001).toPandas()
    features = segments.buyer_features(spark, sf0001).toPandas()
    sizes = {r.rfm_segment: r[1] for r in segments.rfm_distribution(spark, sf0001).collect()}
    assert moved.groupby("to_segment").customers.sum().to_dict() == sizes
    assert abs(moved.monetary.sum() - features.monetary.sum()) < 1e-6
    assert "Not yet a buyer" in set(moved.from_segment) and len(set(moved.from_segment)) > 1


def _by_purchases(events):
    """A stand-in for the trained segments, made up for the test: new events move users between them."""
    bought = events.groupBy("user_id").agg(F.sum("is_purchase").alias("n")).where("n > 0")
    return bought.select("user_id", F.when(F.col("n") % 2 == 0, "even").otherwise("odd").alias("cluster_label"), F.lit("all").alias("rfm_segment"))
