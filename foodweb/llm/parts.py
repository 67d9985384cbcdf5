"""Tables that every task needs as a whole, in parts that are small enough to send to all of them."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def bounded_parts(table: DataFrame, part_bytes: int, text: str = "text") -> Iterator[list[Row]]:
    """All rows with a text, which comes as UTF-8 bytes, in parts of about `part_bytes` of text each."""
    size = table.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = 1 + size // part_bytes
    rows = table.where(F.col(text).isNotNull()).withColumn(text, F.col(text).cast("binary"))
    for part in range(parts):
        yield rows.where(F.pmod(F.xxhash64(*table.columns), F.lit(parts)) == part).collect()
