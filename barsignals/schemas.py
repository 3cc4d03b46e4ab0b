"""Explicit schemas for every table the library reads or writes.

Landed tables are read with these schemas, never inferred.  Timestamps carry
no time zone (``timestamp_ntz``); prices at rest are ``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(10, 2)
RSI = T.DecimalType(5, 2)
CONFIDENCE = T.DecimalType(5, 4)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- landed input
BAR_FEED = _struct(
    ("ticker", T.StringType()), ("bar_ts", TS),
    ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("close", T.DoubleType()), ("adj_close", T.DoubleType()), ("volume", T.DoubleType()),
    ("batch_id", T.LongType()), ("fetched_at", TS),
)

FETCH_BATCHES = _struct(
    ("batch_id", T.LongType()), ("run_date", T.DateType()), ("mode", T.StringType()),
    ("window_start", T.DateType()), ("window_end", T.DateType()),
    ("landed_at", TS), ("tickers_requested", T.IntegerType()),
)

VENDOR_PAYLOADS = _struct(
    ("payload_id", T.LongType()), ("batch_id", T.LongType()), ("ticker", T.StringType()),
    ("format", T.StringType()), ("fetched_at", TS), ("body", T.StringType()),
)

INSTRUMENTS = _struct(
    ("ticker", T.StringType()), ("name", T.StringType()), ("exchange", T.StringType()),
    ("sector", T.StringType()), ("currency", T.StringType()), ("listed_on", T.DateType()),
    ("delisted_on", T.DateType()), ("tracked", T.BooleanType()),
)

SIGNAL_LOG = _struct(
    ("ticker", T.StringType()), ("signal_date", T.DateType()), ("signal", T.StringType()),
    ("rsi", RSI), ("price", PRICE), ("confidence", CONFIDENCE),
    ("model_version", T.StringType()), ("created_at", TS),
)

PREDICTION_LOG = _struct(
    ("ticker", T.StringType()), ("prediction_date", TS), ("features", T.StringType()),
    ("prediction", T.StringType()), ("probabilities", T.StringType()),
    ("model_name", T.StringType()), ("model_version", T.StringType()), ("created_at", TS),
)

MODEL_REGISTRY = _struct(
    ("name", T.StringType()), ("version", T.IntegerType()), ("stage", T.StringType()),
    ("run_id", T.StringType()), ("started_at", TS), ("path", T.StringType()),
)

LANDED = {
    "bar_feed": BAR_FEED,
    "fetch_batches": FETCH_BATCHES,
    "vendor_payloads": VENDOR_PAYLOADS,
    "instruments": INSTRUMENTS,
    "signal_log": SIGNAL_LOG,
    "prediction_log": PREDICTION_LOG,
    "model_registry": MODEL_REGISTRY,
}

# ---------------------------------------------------------------- stored tables
MARKET_DATA = _struct(
    ("ticker", T.StringType()), ("date", T.DateType()),
    ("open", PRICE), ("high", PRICE), ("low", PRICE), ("close", PRICE),
    ("volume", T.LongType()), ("created_at", TS),
)

WEEKLY_BARS = _struct(
    ("ticker", T.StringType()), ("week_start", T.DateType()), ("week_end", T.DateType()),
    ("open", PRICE), ("high", PRICE), ("low", PRICE), ("close", PRICE),
    ("volume", T.LongType()),
)

RSI_WEEKLY = _struct(
    *[(f.name, f.dataType) for f in WEEKLY_BARS.fields],
    ("rsi", RSI), ("signal", T.StringType()), ("created_at", TS), ("updated_at", TS),
)

# The smoothed averages behind each week's RSI, unrounded.
RSI_STATE = _struct(
    ("ticker", T.StringType()), ("week_start", T.DateType()), ("close", PRICE),
    ("avg_gain", T.DoubleType()), ("avg_loss", T.DoubleType()),
)

SIGNAL_ALERTS = _struct(
    ("ticker", T.StringType()), ("date", T.DateType()), ("week_start", T.DateType()), ("close", PRICE),
    ("rsi", RSI), ("signal", T.StringType()), ("previous_signal", T.StringType()),
)

TRADING_SIGNALS = SIGNAL_LOG

MODEL_PREDICTIONS = PREDICTION_LOG

PIPELINE_RUNS = _struct(
    ("pipeline_name", T.StringType()), ("run_date", TS), ("status", T.StringType()),
    ("records_processed", T.IntegerType()), ("error_message", T.StringType()),
    ("execution_time_seconds", T.IntegerType()), ("created_at", TS),
)

QUARANTINE = _struct(
    ("source", T.StringType()), ("ticker", T.StringType()), ("date", T.DateType()),
    ("batch_id", T.LongType()), ("fetched_at", TS), ("reason", T.StringType()),
    ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("close", T.DoubleType()), ("volume", T.DoubleType()), ("quarantined_at", TS),
)

# Streaming ingest state: the best accepted row per key, with its ordering.
STREAM_BEST = _struct(
    ("ticker", T.StringType()), ("date", T.DateType()),
    ("open", PRICE), ("high", PRICE), ("low", PRICE), ("close", PRICE),
    ("volume", T.LongType()), ("fetched_at", TS), ("batch_id", T.LongType()),
)

FEED_KEYS = _struct(("batch_id", T.LongType()), ("ticker", T.StringType()))

TRAINING_METRICS = _struct(
    ("run_id", T.StringType()), ("kind", T.StringType()), ("key", T.StringType()),
    ("value", T.DoubleType()),
)

FEATURE_COLUMNS = ["rsi_normalized", "volume_ratio", "price_vs_ma10", "volatility", "rsi_momentum"]
