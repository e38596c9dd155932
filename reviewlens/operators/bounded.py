"""Bringing small reference tables to the driver, only behind a size check.

Stop-word lists, sentiment lexicons and fitted vocabularies become literals in
expressions or ML stage parameters. They are fetched with a hard row bound so a
table that unexpectedly grows with the data fails loudly instead of flooding
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_LIMIT = 100_000


class TooLargeError(ValueError):
    """A table meant to be small has more rows than allowed."""


def collect_bounded(df: DataFrame, limit: int = DEFAULT_LIMIT) -> list:
    """Collect at most ``limit`` rows; raise if the table holds more."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"expected at most {limit} rows, found more")
    return rows


def word_list(df: DataFrame, column: str = "term", limit: int = DEFAULT_LIMIT) -> list[str]:
    """Distinct non-null values of a word column, sorted."""
    rows = collect_bounded(df.select(column).where(f"{column} IS NOT NULL").distinct(), limit)
    return sorted(r[0] for r in rows)


def term_map(df: DataFrame, key: str = "term", value: str = "valence", limit: int = DEFAULT_LIMIT) -> dict:
    """``{key: value}`` from a two-column reference table with unique keys."""
    rows = collect_bounded(df.select(key, value).where(f"{key} IS NOT NULL"), limit)
    return {r[0]: float(r[1]) for r in rows if r[1] is not None}
