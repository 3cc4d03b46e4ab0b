"""Payload parsing, the CSV fallback rule, validation and D."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsignals import schemas
from barsignals.operators import candidates as cand
from barsignals.plans import ingest
from barsignals.plans.reference_sql import statement
from barsignals.sources.feed import normalize_feed
from barsignals.sources.payloads import parse_csv_payloads, parse_json_payloads
from conftest import assert_same, duck, frame

TS = dt.datetime(2024, 5, 2, 22, 10)
HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def payloads(spark, rows):
    return spark.createDataFrame(rows, schemas.VENDOR_PAYLOADS)


def test_csv_parsing_rules(spark):
    # Made-up vendor responses covering the dirty shapes the parser must handle.
    bodies = [
        (1, 10, " abc ", "csv", TS, f"{HEADER}\r\n2024-04-25,1.5,2,1,1.75,1.7,100\r\n\r\n"
                                     "2024-04-26,null,2,1,,1.7,\r\n"),
        (2, 10, "XYZ", "csv", TS, "<html><body>Error 503</body></html>"),
        (3, 11, "XYZ", "csv", TS, HEADER + "\n"),
        (4, 11, "XYZ", "csv", TS, f"\n\n{HEADER}\nnot-a-date,1,2,3,4,5,6.5\n"),
        (5, 12, None, "csv", TS, f"{HEADER}\n2024-04-25,1,1,1,1,1,1\n"),
        (6, 12, "XYZ", "json", TS, "[]"),
    ]
    out = frame(parse_csv_payloads(payloads(spark, bodies))).sort_values(["payload_id", "line_no"])
    assert out[["payload_id", "line_no"]].values.tolist() == [[1, 1], [1, 2], [4, 1], [5, 1]]
    first = out.iloc[0]
    assert first["ticker"] == "ABC" and str(first["date"]) == "2024-04-25"
    assert first["open"] == 1.5 and first["volume"] == 100.0
    second = out.iloc[1]
    assert second["open"] != second["open"] or second["open"] is None
    assert second["close"] != second["close"] or second["close"] is None
    assert out.iloc[2]["date"] is None and out.iloc[2]["volume"] == 6.5
    assert out.iloc[3]["ticker"] is None


def test_json_parsing_rules(spark):
    # Made-up whole-batch documents: valid, an object, truncated, missing keys.
    bodies = [
        (1, 20, None, "json", TS,
         '[{"ticker":" qq ","date":"2024-05-01T00:00:00.000","open":1,"high":2,"low":0.5,'
         '"close":1.5,"volume":10.5},{"ticker":"RR","date":"2024-05-02T00:00:00.000",'
         '"open":null,"high":2,"low":1,"close":1}]'),
        (2, 20, None, "json", TS, '{"ticker":"QQ","date":"2024-05-01T00:00:00.000"}'),
        (3, 20, None, "json", TS, '[{"ticker":"QQ","date":"2024-05-01T00:0'),
        (4, 20, "QQ", "csv", TS, "[]"),
    ]
    out = frame(parse_json_payloads(payloads(spark, bodies))).sort_values("element_no")
    assert out["payload_id"].tolist() == [1, 1]
    assert out["element_no"].tolist() == [0, 1]
    assert out["ticker"].tolist() == ["QQ", "RR"]
    assert [str(d) for d in out["date"]] == ["2024-05-01", "2024-05-02"]
    assert out["volume"].iloc[0] == 10.5
    assert out["volume"].isna().iloc[1] and out["open"].isna().iloc[1]


def test_csv_only_without_primary_feed_row(spark):
    feed = normalize_feed(spark.createDataFrame(
        [("aaa ", dt.datetime(2024, 5, 1), 1.0, 1.0, 1.0, 1.0, None, 5.0, 7, TS)], schemas.BAR_FEED))
    csv = parse_csv_payloads(payloads(spark, [
        (1, 7, "AAA", "csv", TS, f"{HEADER}\n2024-05-01,2,2,2,2,2,9\n"),
        (2, 8, "AAA", "csv", TS, f"{HEADER}\n2024-05-01,3,3,3,3,3,9\n"),
    ]))
    js = parse_json_payloads(payloads(spark, []))
    out = frame(cand.union_bar_sources(feed, js, csv))
    assert sorted(zip(out["source"], out["batch_id"])) == [("csv", 8), ("feed", 7)]


def test_validation_reasons_in_order(spark):
    rows = [
        ("TOOLONGTICKER", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0),
        ("", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1.0),
        ("AAA", None, float("nan"), 1.0, 1.0, 1.0, 1.0),
        ("AAA", "2024-01-02", float("nan"), float("inf"), 1.0, 1.0, 1.0),
        ("AAA", "2024-01-02", 1.0, float("inf"), 1.0, 1.0, None),
        ("AAA", "2024-01-02", 1.0, 1.0, 1.0, 1.0, float("-inf")),
        ("AAA", "2024-01-02", 99999999.995, 1.0, 1.0, 1.0, 1.0),
        ("AAA", "2024-01-02", 1e9, 1.0, 1.0, 1.0, 1.0),
        ("AAA", "2024-01-02", 1.005, 152.3800048828125, -2.0, 0.0, 12.9),
        ("AAA", "2024-01-02", 99999999.994, 1.0, 1.0, 1.0, -7.9),
    ]
    df = spark.createDataFrame(
        [("feed", t, dt.date.fromisoformat(d) if d else None, o, h, lo, c, None, v, 1, TS)
         for t, d, o, h, lo, c, v in rows],
        "source string, ticker string, date date, open double, high double, low double, "
        "close double, adj_close double, volume double, batch_id long, fetched_at timestamp_ntz")
    out = frame(cand.validate_bars(df))
    assert out["reason"].tolist()[:8] == ["bad_ticker", "bad_ticker", "missing_date",
                                          "missing_value", "missing_value", "not_finite",
                                          "out_of_range", "out_of_range"]
    ok = out.iloc[8]
    assert ok["accepted"] and ok["open"] == 1.01 and ok["high"] == 152.38
    assert ok["low"] == -2.0 and ok["volume"] == 12
    assert out.iloc[9]["open"] == 99999999.99 and out.iloc[9]["volume"] == -7
    assert out.iloc[0]["open"] is None or out.iloc[0]["open"] != out.iloc[0]["open"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_daily_bars_match_reference_sql(spark, scale):
    from conftest import data_dir
    d = data_dir(scale)
    got = frame(ingest.clean_daily_bars(spark, d).drop("created_at"))
    want = duck(d, statement("daily", "SELECT * FROM d"))
    assert_same(got, want, ["ticker", "date"])


def test_validated_bars_match_reference_sql(spark):
    from conftest import data_dir
    d = data_dir("odd")
    cols = ["source", "ticker", "date", "batch_id", "fetched_at", "accepted", "reason",
            "open", "high", "low", "close", "volume"]
    got = frame(ingest.validated_bars(spark, d).groupBy(*cols).agg(F.count("*").alias("n")))
    want = duck(d, statement("candidates", f"SELECT {', '.join(cols)}, count(*) AS n "
                                           "FROM validated GROUP BY ALL"))
    assert_same(got, want, ["source", "ticker", "date", "batch_id", "fetched_at", "reason",
                            "open", "close", "volume", "n"])


def test_ingest_window_is_end_exclusive(spark, small_dir):
    rows = frame(ingest.ingest_window_rows(spark, small_dir, "2024-06-04"))
    assert rows["date"].map(str).between("2024-05-28", "2024-06-03").all()
    back = frame(ingest.ingest_window_rows(spark, small_dir, "2024-06-04", backfill=True,
                                           start="2024-06-01"))
    assert back["date"].map(str).between("2024-06-01", "2024-06-03").all()
