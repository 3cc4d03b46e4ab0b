"""Reference statements in DuckDB SQL for testing the Spark queries.

The ``.sql`` files beside this module each hold a chain of CTEs that states
what a query computes, in a second engine, without sharing code with the
Spark plans.  Tests run them over the same Parquet tables (registered as
views under their table names) and compare results.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent

# CTE chains in dependency order.
CHAINS = {
    "candidates": ["candidate_bars"],
    "daily": ["candidate_bars", "clean_daily_bars"],
    "rsi": ["candidate_bars", "clean_daily_bars", "weekly_rsi_signals"],
}


@cache
def _text(name: str) -> str:
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def statement(chain: str, select: str, extra_ctes: str | None = None,
              daily_in: str = "SELECT * FROM d") -> str:
    """``WITH RECURSIVE <chain CTEs>[, extra] <select>``.

    For the ``rsi`` chain, ``daily_in`` selects the daily rows the weekly
    roll-up reads (all of D by default).
    """
    parts = []
    for name in CHAINS[chain]:
        if name == "weekly_rsi_signals":
            parts.append(f"daily_in AS ({daily_in})")
        parts.append(_text(name))
    if extra_ctes:
        parts.append(extra_ctes.strip())
    return "WITH RECURSIVE " + ",\n".join(parts) + "\n" + select
