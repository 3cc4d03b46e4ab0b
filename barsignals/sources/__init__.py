"""Readers for landed tables and vendor payloads."""

from barsignals.sources.tables import read_table
from barsignals.sources.feed import load_bar_feed, normalize_feed
from barsignals.sources.payloads import parse_csv_payloads, parse_json_payloads

__all__ = ["read_table", "load_bar_feed", "normalize_feed", "parse_csv_payloads",
           "parse_json_payloads"]
