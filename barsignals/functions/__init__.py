"""Column expressions shared by the operators; all run JVM-side."""

from barsignals.functions.columns import (
    BUY, NEUTRAL, SELL, SIGNALS,
    calendar_date, classify_rsi, is_finite, is_missing, json_value, normalize_ticker,
    round_cents, round_half_up, timestamp_ntz, to_price, truncate_volume, week_ending_sunday,
)

__all__ = [
    "BUY", "NEUTRAL", "SELL", "SIGNALS",
    "calendar_date", "classify_rsi", "is_finite", "is_missing", "json_value", "normalize_ticker",
    "round_cents", "round_half_up", "timestamp_ntz", "to_price", "truncate_volume",
    "week_ending_sunday",
]
