"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signal labels and the RSI thresholds that separate them: strictly below 37 is
# oversold (BUY), strictly above 77 is overbought (SELL), anything else NEUTRAL.
BUY, NEUTRAL, SELL = "BUY", "NEUTRAL", "SELL"
SIGNALS = (BUY, NEUTRAL, SELL)
OVERSOLD_BELOW = 37.0
OVERBOUGHT_ABOVE = 77.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters trimmed from both ends of a ticker: ASCII white space.
WHITESPACE = " \t\n\r\f\v"


def normalize_ticker(c: Column | str) -> Column:
    """Trim surrounding white space and upper-case; case and padding never matter."""
    return F.upper(F.btrim(_col(c), F.lit(WHITESPACE)))


def timestamp_ntz(value) -> Column:
    """A zone-less timestamp literal from a ``datetime``, ``date`` or ISO text.

    The value goes through its ISO text, so the result never depends on the
    Python process's or the session's time zone.
    """
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def json_value(text: Column, kind: str, opening: str) -> Column:
    """A text that is one valid JSON value starting with ``opening``, read as the type ``kind``; else NULL.

    The text is parsed once, as the first entry of an object whose second entry
    is the text's length.  That entry is only reached if nothing before it is
    broken, and nothing follows the value.  A key may repeat; its last value counts.
    """
    size = F.length(text)
    whole = F.concat(F.lit('{"value":'), text, F.lit(',"size":'), size.cast("string"), F.lit("}"))
    parsed = F.from_json(whole, f"value {kind}, size long",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((parsed["size"] == size) & F.btrim(text, F.lit(" \t\r\n")).startswith(opening), parsed["value"])


def calendar_date(c: Column | str) -> Column:
    """Calendar date of a zone-less timestamp; the time of day is ignored."""
    return F.to_date(_col(c))


def week_ending_sunday(c: Column | str) -> Column:
    """Label a date with the Sunday that ends its Monday-to-Sunday week.

    ``trunc(d, 'week')`` is the Monday on or before ``d``; six days later is
    its Sunday, so a Sunday maps to itself and a Monday to the next Sunday.
    """
    return F.date_add(F.trunc(_col(c), "week"), 6)


def is_missing(c: Column | str) -> Column:
    """NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def is_finite(c: Column | str) -> Column:
    c = _col(c)
    return (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero.  ``F.round`` uses HALF_UP on the decimal
    form of a double; ``bround`` (half-even) is never used for storage."""
    return F.round(_col(c), scale)


def round_cents(c: Column | str) -> Column:
    return round_half_up(c, 2)


def to_price(c: Column | str) -> Column:
    """A double price as ``decimal(10,2)``, rounded half away from zero.

    The cast rounds HALF_UP on the double's decimal form, exactly as
    ``round(c, 2)`` does, in one step.  ``try_cast`` keeps a value beyond the
    decimal's range from failing the job; validation rejects such rows
    before they reach a table.
    """
    return _col(c).try_cast("decimal(10,2)")


def truncate_volume(c: Column | str) -> Column:
    """Share volume as ``bigint``, truncated toward zero."""
    return _col(c).try_cast("bigint")


def classify_rsi(c: Column | str, oversold_below: float = OVERSOLD_BELOW,
                 overbought_above: float = OVERBOUGHT_ABOVE) -> Column:
    """BUY below the lower bound, SELL above the upper bound, else NEUTRAL.

    NULL and NaN are NEUTRAL.  NaN is tested first because Spark orders NaN
    above every number, so ``NaN > 77`` is true.
    """
    c = _col(c)
    return (F.when(c.isNull() | F.isnan(c), F.lit(NEUTRAL))
            .when(c < oversold_below, F.lit(BUY))
            .when(c > overbought_above, F.lit(SELL))
            .otherwise(F.lit(NEUTRAL)))
