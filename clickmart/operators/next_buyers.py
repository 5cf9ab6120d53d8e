"""Who will buy next: a logistic regression on what each user did so far.

The model learns from the past alone.  It sees users as they stood one period before the
day of the prediction, learns which of them bought within that period, and is then applied
to users as they stand on the day itself.  Behaviour is measured per day of history, so
that both views are on one scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.sources.tables import stored

PERIOD_DAYS = 7
FEATURES = ["events", "views", "carts", "purchases", "recent_events", "days_since_last"]


def _behaviour(day: dt.date) -> list[Column]:
    """Aggregates of a user's events before ``day``."""
    before = F.col("event_date") < F.lit(day)
    recent = before & (F.col("event_date") >= F.lit(day - dt.timedelta(days=PERIOD_DAYS)))
    return [
        F.count(F.when(before, 1)).alias("events"),
        *[F.sum(F.when(before, F.col(f"is_{t}")).otherwise(0)).alias(f"{t}s") for t in ("view", "cart", "purchase")],
        F.count(F.when(recent, 1)).alias("recent_events"),
        F.datediff(F.lit(day), F.max(F.when(before, F.col("event_date")))).alias("days_since_last"),
    ]


def _features(users: DataFrame, day: dt.date, first_day: dt.date) -> DataFrame:
    """Log of each count per period of history, as one vector; users without events before ``day`` are left out."""
    periods = max((day - first_day).days, 1) / PERIOD_DAYS
    scaled = [F.log1p(F.col(c) / periods).alias(c) for c in FEATURES[:4]]
    known = users.where(F.col("events") > 0).select(
        "user_id", "bought", *scaled, *[F.log1p(c).alias(c) for c in FEATURES[4:]]
    )
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def predict_buyers(events: DataFrame, day: dt.date) -> DataFrame:
    """Per user with cleaned events before ``day``: the chance of a purchase from then on, and whether there was one.

    If the period before ``day`` gives nothing to learn from (no user known before it, or all
    or none of them bought in it), every user gets the same chance: the share of buyers in
    it, with one buyer and one other user added.
    """
    earlier = day - dt.timedelta(days=PERIOD_DAYS)
    bought = F.col("is_purchase") == 1
    in_period = (F.col("event_date") >= F.lit(earlier)) & (F.col("event_date") < F.lit(day))
    users = stored(
        events.groupBy("user_id").agg(
            F.struct(*_behaviour(earlier), F.coalesce(F.bool_or(bought & in_period), F.lit(False)).alias("bought")).alias("then"),
            F.struct(
                *_behaviour(day), F.coalesce(F.bool_or(bought & (F.col("event_date") >= F.lit(day))), F.lit(False)).alias("bought")
            ).alias("now"),
            F.min("event_date").alias("first_date"),
        ),
        "user-behaviour",
    )
    first_day = users.agg(F.min("first_date")).first()[0] or day
    past = _features(users.select("user_id", "then.*"), earlier, first_day).withColumn("label", F.col("bought").cast("double"))
    present = _features(users.select("user_id", "now.*"), day, first_day)
    known, buyers = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < buyers < known:
        model = LogisticRegression(regParam=0.001).fit(past)
        scored = model.transform(present).withColumn("chance", vector_to_array("probability")[1])
    else:
        scored = present.withColumn("chance", F.lit((buyers + 1) / (known + 2)))
    return scored.select("user_id", F.col("chance").alias("probability"), "bought")


def ranking_quality(predictions: DataFrame) -> float | None:
    """Area under the ROC curve of ``probability`` against ``bought``; None unless some users bought and some did not."""
    if predictions.select("bought").distinct().count() < 2:
        return None
    labelled = predictions.select("probability", F.col("bought").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(labelled)
