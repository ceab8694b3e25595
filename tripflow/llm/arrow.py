"""Run a function over whole Arrow batches of a DataFrame, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, text_index: int, budget: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts stay near the budget; one long text makes a run of its own."""
    if not batch.num_rows:
        return
    column = batch.column(text_index)
    measure = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    sizes = pc.fill_null(measure(column), 0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if row > start and total + size > budget:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    yield batch.slice(start)


def map_batches(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]], schema: str, text_index: int = 1
) -> DataFrame:
    """Apply a batch function in every task.

    ``make`` runs once per task and returns the function, so that tables and
    caches are built where they are used. The function gets a record batch and
    returns one column per field of ``schema``. Column ``text_index`` holds the
    texts whose size bounds a batch.
    """
    fields = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = None
        for whole in batches:
            for batch in slices(whole, text_index):
                work = work or make()
                columns = work(batch)
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for f, c in zip(fields, columns.values(), strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return df.mapInArrow(run, _as_struct(schema))


def _as_struct(schema: str) -> StructType:
    parsed = _parse_datatype_string(schema)
    assert isinstance(parsed, StructType)
    return parsed
