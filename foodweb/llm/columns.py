"""Columns that need Python: worked out batch by batch beside the columns that a result keeps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_worked_columns(df: DataFrame, keep: Sequence[str], inputs: Sequence[Column],
                        work: Callable[..., Sequence[pa.Array]], added: StructType) -> DataFrame:
    """The columns `keep` of `df`, then those of `added`, which `work` returns for a batch of the inputs.

    Each row stays in its task, so nothing is shuffled. Columns of `df` that are neither kept nor an input
    are not read.
    """
    slim = df.select(*(F.col(f"`{name}`") for name in keep),
                     *(column.alias(f"_input_{i}") for i, column in enumerate(inputs)))
    schema = StructType(slim.schema.fields[:len(keep)] + added.fields)
    kept, names = len(keep), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = batch.columns
                yield pa.RecordBatch.from_arrays([*columns[:kept], *work(*columns[kept:])], names=names)

    return slim.mapInArrow(run, schema)
