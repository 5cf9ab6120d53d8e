"""How later deliveries restate daily revenue that was reported before.

A cleaned purchase counts from the first load that brings it until the load that makes its
user a bot.  Both days follow from one aggregation each, so all loads are compared in one
pass, however many there are, and nothing is cleaned again for each of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import money, utc_date
from clickmart.operators import cleaning
from clickmart.sources.tables import BRONZE_COLUMNS, stored

# Load day of the rows that were there before the first delivery.
AT_START = dt.date(1970, 1, 1)


def restated_revenue(export: DataFrame, deliveries: DataFrame, max_events: int = cleaning.DEFAULT_MAX_EVENTS) -> DataFrame:
    """Per load day and event date whose revenue or orders changed, both values before and after that load.

    ``export`` holds the raw events loaded at the start, ``deliveries`` later raw events with
    their load day in ``loaded_on``.  Repeats change nothing, but they count towards the
    ``max_events`` valid rows beyond which a user is a bot, whose events then all go.
    """
    loaded = export.select(*BRONZE_COLUMNS, F.lit(AT_START).alias("loaded_on")).unionByName(
        deliveries.select(*BRONZE_COLUMNS, "loaded_on")
    )
    valid = cleaning.filter_valid_events(cleaning.normalize_attributes(loaded))
    so_far = Window.partitionBy("user_id").orderBy("loaded_on")
    bots = stored(
        valid.groupBy("user_id", "loaded_on")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("n", F.sum("n").over(so_far))
        .where(F.col("n") > max_events)
        .groupBy("user_id")
        .agg(F.min("loaded_on").alias("bot_from")),
        "bots",
    )
    counted = (
        valid.where(F.col("event_type") == "purchase")
        .groupBy(*BRONZE_COLUMNS)
        .agg(F.min("loaded_on").alias("known_from"))
        .join(bots, "user_id", "left")
        .where(F.col("bot_from").isNull() | (F.col("known_from") < F.col("bot_from")))
    )
    amount = money("price")
    gained = F.struct(F.col("known_from").alias("loaded_on"), amount.alias("revenue"), F.lit(1).alias("orders"))
    lost = F.struct(F.col("bot_from").alias("loaded_on"), (-amount).alias("revenue"), F.lit(-1).alias("orders"))
    changes = (
        counted.select(utc_date("event_time").alias("event_date"), F.inline(F.array(gained, lost)))
        .where(F.col("loaded_on").isNotNull())
        .groupBy("loaded_on", "event_date")
        .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )
    until = Window.partitionBy("event_date").orderBy("loaded_on")
    after_revenue, after_orders = F.sum("revenue").over(until), F.sum("orders").over(until)
    # The export's own rows take part in the running sums, but they restate nothing.
    return (
        changes.select(
            "loaded_on",
            "event_date",
            (after_revenue - F.col("revenue")).cast("double").alias("revenue_before"),
            after_revenue.cast("double").alias("revenue_after"),
            (after_orders - F.col("orders")).alias("orders_before"),
            after_orders.alias("orders_after"),
            ((F.col("revenue") != 0) | (F.col("orders") != 0)).alias("changed"),
        )
        .where(F.col("changed") & (F.col("loaded_on") > F.lit(AT_START)))
        .drop("changed")
    )
