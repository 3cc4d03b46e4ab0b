"""Parse the vendor's raw text responses into bar rows.

Both parsers stay JVM-side: bodies are split and exploded with built-in
array functions (CSV) or decoded with ``from_json`` (JSON), so a payload of
tens of kilobytes never leaves the executor that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.functions import json_value, normalize_ticker

# The header line of a well-formed CSV fallback response.
CSV_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
CSV_NUMBER_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

# One JSON record of a whole-batch document.
JSON_RECORDS_SCHEMA = (
    "array<struct<ticker:string,date:string,open:double,high:double,low:double,"
    "close:double,volume:double>>"
)


def _csv_lines(body: Column) -> Column:
    """Lines of a body with CR stripped and blank lines dropped."""
    lines = F.transform(F.split(body, "\n"), lambda line: F.regexp_replace(line, "\r$", ""))
    return F.filter(lines, lambda line: ~line.rlike(r"^\s*$"))


def _number(field: Column) -> Column:
    """A CSV field as double; empty, ``null`` or unparseable text gives NULL."""
    return F.trim(field).try_cast("double")


def parse_csv_payloads(payloads: DataFrame) -> DataFrame:
    """One row per data line of each ``csv`` payload.

    A body whose first non-blank line is not exactly the expected header (an
    HTML error page, say) yields no rows, and a header alone yields none.
    ``line_no`` counts the data lines from 1, after blank lines are dropped.
    """
    csv = (payloads.where(F.col("format") == "csv")
           .select("payload_id", "batch_id", "ticker", "fetched_at",
                   _csv_lines(F.col("body")).alias("lines"))
           .where(F.try_element_at("lines", F.lit(1)) == F.lit(CSV_HEADER)))
    rows = csv.select(
        "payload_id", "batch_id", "ticker", "fetched_at",
        F.posexplode(F.slice("lines", 2, F.size("lines"))).alias("pos", "line"))
    fields = F.split("line", ",")

    def field(i: int) -> Column:
        return F.try_element_at(fields, F.lit(i))

    numbers = [_number(field(i + 2)).alias(name) for i, name in enumerate(CSV_NUMBER_FIELDS)]
    return rows.select(
        "payload_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        normalize_ticker("ticker").alias("ticker"),
        F.try_to_date(F.trim(field(1)), "yyyy-MM-dd").alias("date"),
        *numbers,
        "batch_id", "fetched_at",
    )


def parse_json_payloads(payloads: DataFrame) -> DataFrame:
    """One row per element of each ``json`` payload's array of bar records.

    ``element_no`` is the 0-based position.  A missing key or JSON null gives
    NULL; a body that is not a valid JSON array (a lone object, say) yields no rows.
    """
    docs = (payloads.where(F.col("format") == "json")
            .select("payload_id", "batch_id", "fetched_at",
                    json_value(F.col("body"), JSON_RECORDS_SCHEMA, "[").alias("records")))
    rows = docs.select("payload_id", "batch_id", "fetched_at",
                       F.posexplode("records").alias("pos", "r"))
    return rows.select(
        "payload_id",
        F.col("pos").cast("int").alias("element_no"),
        normalize_ticker("r.ticker").alias("ticker"),
        F.try_to_date(F.substring("r.date", 1, 10), "yyyy-MM-dd").alias("date"),
        F.col("r.open").alias("open"), F.col("r.high").alias("high"),
        F.col("r.low").alias("low"), F.col("r.close").alias("close"),
        F.col("r.volume").alias("volume"),
        "batch_id", "fetched_at",
    )
