"""Portable, seeded uniform numbers keyed by text.

``uniform(seed, key)`` is the first 13 hex digits of ``md5("seed:key")`` read
as an integer and divided by 2^52, a number in [0, 1).  Any engine with md5
gives the same value, so samples, splits, folds and draws are repeatable and
can be checked against an independent implementation.  It is a pure column
expression: no shuffle, no state, and the same value on every retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 52)


def uniform(seed: int | str, key: Column | str) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(_SCALE)


def uniform_sql(seed: int | str, key_sql: str) -> str:
    """The same number as a DuckDB expression over ``key_sql``."""
    return f"(('0x' || substr(md5('{seed}:' || ({key_sql})), 1, 13))::BIGINT / 4503599627370496.0)"
