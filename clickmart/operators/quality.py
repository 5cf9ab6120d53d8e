"""Data tests on warehouse tables: not-null, unique and accepted-values rules.

Each single test returns the offending rows or keys.  The report computes all
not-null counts of a table in one conditional aggregation, so a table is
scanned once for them, plus one grouped pass per uniqueness rule.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators import rollups as _r
from clickmart.operators.cleaning import VALID_EVENT_TYPES, over_silver
from clickmart.sources.tables import BRONZE_COLUMNS

# The declared warehouse rules: (table, column, test).
WAREHOUSE_RULES = [
    ("bronze_events", "user_id", "not_null"),
    ("bronze_events", "product_id", "not_null"),
    ("bronze_events", "event_type", "accepted_values"),
    ("silver_events", "event_type", "accepted_values"),
    ("silver_events", "event_time", "not_null"),
    ("silver_events", "user_id", "not_null"),
    ("silver_events", "product_id", "not_null"),
    ("silver_events", "price", "not_null"),
    ("silver_products", "product_id", "not_null"),
    ("silver_products", "product_id", "unique"),
    ("silver_users", "user_id", "not_null"),
    ("silver_users", "user_id", "unique"),
    ("dim_date", "date_id", "not_null"),
    ("dim_date", "date_id", "unique"),
    ("dim_product", "product_id", "not_null"),
    ("dim_product", "product_id", "unique"),
    ("dim_user", "user_id", "not_null"),
    ("dim_user", "user_id", "unique"),
    ("customer_features", "user_id", "not_null"),
    ("customer_features", "user_id", "unique"),
    ("fact_events", "event_sk", "not_null"),
    ("fact_events", "user_id", "not_null"),
    ("fact_events", "product_id", "not_null"),
    ("fact_purchases", "purchase_sk", "not_null"),
]

# Key columns whose duplicates the uniqueness check lists.
UNIQUE_KEYS = [(t, c) for t, c, test in WAREHOUSE_RULES if test == "unique"]

ACCEPTED_VALUES = {"event_type": list(VALID_EVENT_TYPES)}


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Non-NULL values outside ``values``, with how many rows hold each."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def bronze_not_null(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a NULL user or product id, once per failing column."""
    parts = [
        check_not_null(bronze, c).select(F.lit(c).alias("column_name"), *BRONZE_COLUMNS)
        for c in ("user_id", "product_id")
    ]
    return parts[0].unionByName(parts[1])


def rejected_event_types(bronze: DataFrame) -> DataFrame:
    """Event types outside view, cart and purchase (exact match), with their row counts."""
    return check_accepted_values(bronze, "event_type", VALID_EVENT_TYPES)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once across the built product, user, date and feature tables."""
    parts = [
        check_unique(tables[t], c).select(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col(c).cast("decimal(38,0)").cast("string").alias("key_value"),
            "occurrences",
        )
        for t, c in UNIQUE_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(tables: dict[str, DataFrame], rules=WAREHOUSE_RULES) -> DataFrame:
    """Failure count and pass/fail status for each rule."""
    parts = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, test in rules:
        by_table.setdefault(table, []).append((column, test))
    for table, checks in by_table.items():
        df = tables[table]
        null_cols = [c for c, t in checks if t == "not_null"]
        if null_cols:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in null_cols])
            parts.append(
                counts.select(
                    F.explode(
                        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in null_cols])
                    ).alias("r")
                ).select(F.lit(table).alias("table_name"), "r.column_name", F.lit("not_null").alias("test"), "r.failures")
            )
        for column, test in checks:
            if test == "unique":
                failures = check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
            elif test == "accepted_values":
                failures = check_accepted_values(df, column, ACCEPTED_VALUES[column]).agg(
                    F.count(F.lit(1)).alias("failures")
                )
            else:
                continue
            parts.append(
                failures.select(
                    F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), "failures"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "column_name",
        "test",
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


# Reference SQL (DuckDB dialect) for the data tests, over a view named shop_events.

BRONZE_NOT_NULL_SQL = """
SELECT 'user_id' AS column_name, * FROM shop_events WHERE user_id IS NULL
UNION ALL
SELECT 'product_id' AS column_name, * FROM shop_events WHERE product_id IS NULL"""

REJECTED_EVENT_TYPES_SQL = """
SELECT event_type, count(*) AS rows FROM shop_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('view', 'cart', 'purchase')
GROUP BY event_type"""

_BUILT_CTES = (
    *_r.DOMINANT_CTES, _r.METRICS_CTE, _r.PRODUCTS_CTE, _r.USER_AGG_CTE, _r.USERS_CTE, _r.FEATURES_CTE,
    _r.FACTS_CTE, _r.PURCHASES_CTE, _r.DIM_DATE_CTE,
)
_UNIQUE_TABLE_SQL = {
    "silver_products": "products", "dim_product": "products", "silver_users": "users",
    "dim_user": "users", "customer_features": "features", "dim_date": "dim_date",
}
DUPLICATE_KEYS_SQL = over_silver(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, count(*) AS occurrences "
        f"FROM {_UNIQUE_TABLE_SQL[t]} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for t, c in UNIQUE_KEYS
    ),
    *_BUILT_CTES,
)

_REPORT_TABLE_SQL = {
    **_UNIQUE_TABLE_SQL, "bronze_events": "shop_events", "silver_events": "silver",
    "fact_events": "facts", "fact_purchases": "purchases",
}


def _rule_sql(table: str, column: str, test: str) -> str:
    src = _REPORT_TABLE_SQL[table]
    if test == "not_null":
        failures = f"(SELECT count(*) FROM {src} WHERE {column} IS NULL)"
    elif test == "unique":
        failures = f"(SELECT count(*) FROM (SELECT {column} FROM {src} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
    else:
        failures = (
            f"(SELECT count(DISTINCT {column}) FROM {src} WHERE {column} IS NOT NULL "
            f"AND {column} NOT IN ('view', 'cart', 'purchase'))"
        )
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{test}' AS test, "
        f"CAST({failures} AS BIGINT) AS failures"
    )


QUALITY_REPORT_SQL = over_silver(
    "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n"
    + "\nUNION ALL\n".join(_rule_sql(*rule) for rule in WAREHOUSE_RULES)
    + ")",
    *_BUILT_CTES,
)
