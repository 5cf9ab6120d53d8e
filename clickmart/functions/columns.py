"""Column helpers: trimming, exact money arithmetic, rounding and UTC calendar parts.

Money is summed as decimals so totals do not depend on row order, and rounding
is done on decimals, which Spark rounds half away from zero.  Calendar parts are
computed from epoch seconds so they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of brand and category code: space and no-break space.
BLANKS = " \u00a0"

# Exact type for prices and money sums (prices carry at most a few decimals).
MONEY = "decimal(24,6)"

_SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove leading and trailing spaces and no-break spaces; inner text is kept."""
    return F.btrim(_col(c), F.lit(BLANKS))


def unknown_if_blank(c) -> Column:
    """Trimmed value, with NULL or empty-after-trim turned into 'Unknown'."""
    return F.coalesce(F.nullif(strip_blanks(c), F.lit("")), F.lit("Unknown"))


def money(c) -> Column:
    """A price as an exact decimal."""
    return _col(c).cast(MONEY)


def money_sum(c, when: Column | None = None) -> Column:
    """Exact decimal sum of prices, optionally of the rows where ``when`` holds."""
    value = money(c)
    if when is not None:
        value = F.when(when, value)
    return F.sum(value)


def round_half_away(c, places: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(_col(c), places).cast("double")


def count_ratio(numerator, denominator, places: int | None = None, zero=None) -> Column:
    """Ratio of two counts.

    Unrounded, it is the double quotient.  With ``places`` it is the exact
    decimal quotient rounded half away from zero.  A zero denominator gives
    ``zero`` (NULL by default).
    """
    num, den = _col(numerator), _col(denominator)
    if places is None:
        value = num.cast("double") / den.cast("double")
    else:
        value = F.round(num.cast("decimal(20,0)") / den.cast("decimal(20,0)"), places).cast("double")
    return F.when(den == 0, _fallback(zero)).otherwise(value)


def money_ratio(amount, count, places: int, zero=None) -> Column:
    """An exact decimal amount divided by a count, rounded half away from zero."""
    den = _col(count)
    value = F.round(_col(amount) / den.cast("decimal(20,0)"), places).cast("double")
    return F.when(den == 0, _fallback(zero)).otherwise(value)


def _fallback(zero) -> Column:
    return F.lit(zero).cast("double") if zero is not None else F.lit(None).cast("double")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour 0-23 of a timestamp in UTC."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def utc_month_start(date_col) -> Column:
    """First instant (00:00:00 UTC) of the month holding a date, as a timestamp."""
    first = F.trunc(_col(date_col), "month")
    return F.timestamp_seconds(F.unix_date(first).cast("long") * _SECONDS_PER_DAY)


def yyyymmdd(date_col) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _col(date_col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def draw_key(id_col, seed: int = 42) -> Column:
    """Repeatable pseudo-random order: lower-case hex MD5 of '<seed>:<id>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(id_col).cast("string")))
