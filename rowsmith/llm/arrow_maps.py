"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_ROWS = 512


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches again, cut to at most `rows` rows, so Python objects stay few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_slices(
    frame: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str, rows: int = SLICE_ROWS
) -> DataFrame:
    """Apply `function` (slice to a dict of column values) to every slice; no shuffle."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, rows):
            yield pa.RecordBatch.from_pydict(function(part), schema=arrow_schema)

    return frame.mapInArrow(run, schema)
