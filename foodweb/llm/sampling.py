"""Bounded samples for fitting small models; everything that is counted or decided covers all rows instead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLICES = 1_000_000


def share_by_hash(key: str, share) -> "F.Column":
    """True for about this share of the keys, the same ones on every run."""
    return F.pmod(F.xxhash64(key), F.lit(_SLICES)) < share * F.lit(float(_SLICES))


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """At most `rows` rows, spread over the whole table by a hash of `key`."""
    total = max(1, df.count())
    return df.where(share_by_hash(key, F.lit(min(1.0, 1.5 * rows / total)))).limit(rows)
