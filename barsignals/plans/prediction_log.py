"""Queries over the log of model predictions and its JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.functions import NEUTRAL, json_value, round_half_up
from barsignals.plans import reference_sql, weekly
from barsignals.plans.features import signal_features
from barsignals.sources.tables import read_table

LOGGED_FEATURES = ["rsi", "volume_ratio", "price_vs_ma10", "volatility", "rsi_momentum"]
# Probability keys as logged, lower-cased; older rows say "hold" for NEUTRAL.
PROBABILITY_KEYS = {"prob_buy": ["buy"], "prob_neutral": ["neutral", "hold"], "prob_sell": ["sell"]}
LEGACY_KEYS = ["buy", "sell", "hold"]


def _json_object(text: Column) -> Column:
    """A JSON object as ``map<string,string>``; NULL when the text is not one."""
    return json_value(text, "map<string,string>", "{")


def _number_for(keys: list[str], obj: Column) -> Column:
    """The first value whose key matches one of ``keys`` case-insensitively."""
    hit = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]).isin(*keys))
    return F.try_element_at(hit, F.lit(1))["value"].try_cast("double")


def normalize_prediction(c: Column | str) -> Column:
    """Upper-cased label with HOLD read as NEUTRAL."""
    up = F.upper(F.col(c) if isinstance(c, str) else c)
    return F.when(up == "HOLD", F.lit(NEUTRAL)).otherwise(up)


def parse_prediction_rows(log: DataFrame) -> DataFrame:
    """Typed feature and probability columns with payload flags."""
    feats = _json_object(F.col("features"))
    probs = _json_object(F.col("probabilities"))
    parsed = log.select(
        "ticker", "prediction_date", "prediction", "model_version", "created_at",
        feats.alias("_f"), probs.alias("_p"))
    values = [F.try_element_at("_f", F.lit(k)).try_cast("double").alias(k) for k in LOGGED_FEATURES]
    values += [_number_for(keys, F.col("_p")).alias(name) for name, keys in PROBABILITY_KEYS.items()]
    out = parsed.select("*", *values)
    present = None
    for c in LOGGED_FEATURES + list(PROBABILITY_KEYS):
        p = F.col(c).isNotNull()
        present = p if present is None else present & p
    ok = F.col("_f").isNotNull() & F.col("_p").isNotNull() & present
    legacy = F.coalesce(F.exists(F.map_keys("_p"), lambda k: k.isin(*LEGACY_KEYS)), F.lit(False))
    return out.select(
        "ticker", "prediction_date", normalize_prediction("prediction").alias("prediction"),
        "model_version", *LOGGED_FEATURES, *PROBABILITY_KEYS,
        ok.alias("payload_ok"), legacy.alias("legacy_keys"), "created_at")


def parse_prediction_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged prediction with its payloads parsed and flagged."""
    return parse_prediction_rows(read_table(spark, data_dir, "prediction_log"))


def recent_predictions(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Logged predictions, newest first, with confidence from the payload.

    confidence is the largest numeric probability, rounded half away from
    zero to 4 places.  With ``n`` only the first n rows are kept (a top-k).
    """
    log = read_table(spark, data_dir, "prediction_log")
    probs = _json_object(F.col("probabilities"))
    numbers = F.filter(F.transform(F.map_values(probs), lambda v: v.try_cast("double")),
                       lambda v: v.isNotNull())
    out = log.select("ticker", "prediction_date", "prediction",
                     round_half_up(F.array_max(numbers), 4).alias("confidence"), "created_at")
    out = out.orderBy(F.col("created_at").desc_nulls_last(), F.col("ticker").asc(),
                      F.col("prediction_date").asc())
    return out.limit(n) if n is not None else out


def prediction_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: logged predictions matched to the computed weekly signal."""
    log = read_table(spark, data_dir, "prediction_log").distinct()
    preds = log.select("ticker", F.to_date("prediction_date").alias("week_start"),
                       normalize_prediction("prediction").alias("prediction"), "model_version")
    signals = weekly.weekly_rsi_signals(spark, data_dir).select("ticker", "week_start", "signal")
    matched = preds.join(signals, ["ticker", "week_start"])
    return (matched.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.count(F.when(F.col("prediction") == F.col("signal"), 1)).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("predictions")))


def feature_skew_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged features against features recomputed from clean bars.

    The join produces one row per logged prediction; the five comparisons are
    unpivoted into (feature, logged, recomputed) rows and aggregated per
    feature.
    """
    logged = parse_prediction_payloads(spark, data_dir).distinct()
    logged = logged.select("ticker", F.to_date("prediction_date").alias("week_start"),
                           *[F.col(c).alias(f"l_{c}") for c in LOGGED_FEATURES])
    feats = signal_features(spark, data_dir)
    joined = logged.join(feats, ["ticker", "week_start"])
    recomputed = {"rsi": F.col("rsi_normalized") * 100, "volume_ratio": F.col("volume_ratio"),
                  "price_vs_ma10": F.col("price_vs_ma10"), "volatility": F.col("volatility"),
                  "rsi_momentum": F.col("rsi_momentum")}
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(f"l_{name}").alias("logged"),
                               expr.alias("recomputed"))
                      for name, expr in recomputed.items()])
    long = joined.select(F.explode(pairs).alias("p")).select("p.*")
    diff = F.abs(F.col("logged") - F.col("recomputed"))
    both = F.col("logged").isNotNull() & F.col("recomputed").isNotNull()
    per = long.groupBy("feature").agg(
        F.count(F.when(both, 1)).alias("n"),
        F.avg(F.when(both, diff)).alias("mean_abs_diff"),
        F.max(F.when(both, diff)).alias("max_abs_diff"),
        F.avg(F.when(both, (diff > 0.01 * F.abs(F.col("recomputed"))).cast("double")))
        .alias("share_off"))
    names = spark.createDataFrame([(n,) for n in recomputed], "feature string")
    return (names.join(per, "feature", "left")
            .select("feature", F.coalesce("n", F.lit(0).cast("long")).alias("n"),
                    "mean_abs_diff", "max_abs_diff", "share_off"))


# ------------------------------------------------------------------ reference statements
# DuckDB SQL stating what the queries above return; the tests compare.

PREDICTION_HIT_RATE_SQL = reference_sql.statement("rsi", """
SELECT model_version, count(*) AS predictions,
       count(*) FILTER (WHERE pred = signal) AS hits,
       count(*) FILTER (WHERE pred = signal) / count(*) AS hit_rate
FROM (SELECT ticker, CAST(prediction_date AS DATE) AS week_start, model_version,
             CASE WHEN upper(prediction) = 'HOLD' THEN 'NEUTRAL' ELSE upper(prediction) END AS pred
      FROM (SELECT DISTINCT * FROM prediction_log)) p
JOIN rsi_signals USING (ticker, week_start)
GROUP BY model_version""")
RECENT_PREDICTIONS_SQL = """
SELECT ticker, prediction_date, prediction,
       CAST(CAST(CAST(list_max(list_filter(list_transform(json_keys(p),
            lambda k: TRY_CAST(json_extract_string(p, '$."' || k || '"') AS DOUBLE)),
            lambda v: v IS NOT NULL)) AS VARCHAR) AS DECIMAL(18,4)) AS DOUBLE) AS confidence,
       created_at
FROM (SELECT *, CASE WHEN CASE WHEN json_valid(probabilities)
                               THEN json_type(probabilities) = 'OBJECT' ELSE false END
                     THEN probabilities END AS p
      FROM prediction_log)"""
PARSE_PREDICTION_PAYLOADS_SQL = """
WITH j AS (
  SELECT *,
         CASE WHEN CASE WHEN json_valid(features) THEN json_type(features) = 'OBJECT'
                        ELSE false END THEN features END AS f,
         CASE WHEN CASE WHEN json_valid(probabilities) THEN json_type(probabilities) = 'OBJECT'
                        ELSE false END THEN probabilities END AS p
  FROM prediction_log
), v AS (
  SELECT *,
    TRY_CAST(json_extract_string(f, '$.rsi') AS DOUBLE) AS rsi,
    TRY_CAST(json_extract_string(f, '$.volume_ratio') AS DOUBLE) AS volume_ratio,
    TRY_CAST(json_extract_string(f, '$.price_vs_ma10') AS DOUBLE) AS price_vs_ma10,
    TRY_CAST(json_extract_string(f, '$.volatility') AS DOUBLE) AS volatility,
    TRY_CAST(json_extract_string(f, '$.rsi_momentum') AS DOUBLE) AS rsi_momentum,
    TRY_CAST(json_extract_string(p, '$."' || list_filter(json_keys(p),
             lambda k: lower(k) = 'buy')[1] || '"') AS DOUBLE) AS prob_buy,
    TRY_CAST(json_extract_string(p, '$."' || list_filter(json_keys(p),
             lambda k: lower(k) IN ('neutral', 'hold'))[1] || '"') AS DOUBLE) AS prob_neutral,
    TRY_CAST(json_extract_string(p, '$."' || list_filter(json_keys(p),
             lambda k: lower(k) = 'sell')[1] || '"') AS DOUBLE) AS prob_sell,
    coalesce(len(list_filter(json_keys(p), lambda k: k IN ('buy', 'sell', 'hold'))) > 0, false)
      AS legacy_keys
  FROM j
)
SELECT ticker, prediction_date,
       CASE WHEN upper(prediction) = 'HOLD' THEN 'NEUTRAL' ELSE upper(prediction) END AS prediction,
       model_version, rsi, volume_ratio, price_vs_ma10, volatility, rsi_momentum,
       prob_buy, prob_neutral, prob_sell,
       coalesce(f IS NOT NULL AND p IS NOT NULL AND rsi IS NOT NULL AND volume_ratio IS NOT NULL
                AND price_vs_ma10 IS NOT NULL AND volatility IS NOT NULL
                AND rsi_momentum IS NOT NULL AND prob_buy IS NOT NULL
                AND prob_neutral IS NOT NULL AND prob_sell IS NOT NULL, false) AS payload_ok,
       legacy_keys, created_at
FROM v"""
