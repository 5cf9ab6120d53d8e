"""clickmart: shop click-stream analytics on Spark.

Raw view, cart and purchase events are cleaned into a silver table, rolled up
into a star schema, checked by data tests, segmented (RFM rules and k-means),
explained (surrogate forest plus exact TreeSHAP), turned into implicit-feedback
recommendations (ALS) and summarised for dashboard questions.  Every operator
takes and returns DataFrames; the ``plans`` package wires them to input tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
