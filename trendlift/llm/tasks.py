"""Run a Python function over Arrow batches inside Spark tasks, and sum fixed-size histograms.

Both helpers keep one batch (or one histogram) in memory per task, whatever the size of the table.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cells of a histogram that travel together in one row.
_BLOCK = 1 << 14
# Rows worked on at once; results leave a task in pieces of this size.
_ROWS = 256


def in_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a task makes of them stays small too."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python in batches of ``_ROWS`` while a table with long values in every row is written.

    Spark otherwise gathers up to 10,000 rows, in its own memory and in Python's.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, _ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, but what it has freed goes back to the machine at the end of each task.

    Spark keeps several Python processes per executor and uses them again; their
    allocators would otherwise hold on to the most that any task has needed.
    """

    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
                trim(0)

    return tidied


def free_columns(df: DataFrame, taken: Iterable[str]) -> list[str]:
    """The columns of ``df`` whose names do not clash with ``taken`` (case ignored, as Spark does)."""
    taken = {name.lower() for name in taken}
    return [c for c in df.columns if c.lower() not in taken]


def quoted(name: str) -> str:
    """A column name as one identifier, also when it holds dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_computed(
    df: DataFrame, value, schema: str, make: Callable[[], Callable[[pa.Array], list]], drop: Iterable[str] = ()
) -> DataFrame:
    """``df`` plus the columns of ``schema``, computed from the column ``value``.

    ``make`` is called once per task and returns the function that maps the
    values of one batch to one list or Arrow array per new column. A column of
    ``df`` that has the name of a new one is replaced. Columns in ``drop`` are
    left out before the rows travel to Python and back.
    """
    new = T._parse_datatype_string(schema)
    kept = free_columns(df, [*new.names, *drop])
    slot = "value to compute from"
    rows = df.select(*[F.col(quoted(c)) for c in kept], value.alias(slot))
    out = T.StructType([*[f for f in rows.schema.fields if f.name != slot], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = make()
        kinds = [to_arrow_type(f.dataType) for f in new.fields]
        for batch in in_pieces(batches):
            made = compute(batch.column(batch.num_columns - 1))
            made = [x if isinstance(x, pa.Array) else pa.array(x, type=k) for x, k in zip(made, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=out.names)

    return rows.mapInArrow(tidy(run), out)


def summed_histogram(df: DataFrame, cells: int, make: Callable[[], Callable[[pa.RecordBatch, np.ndarray], None]]) -> np.ndarray:
    """Add up one histogram of ``cells`` counters over all rows of ``df``.

    ``make`` is called once per task and returns a function that adds a batch
    to the task's counters. Tasks send their counters in blocks, other tasks
    add the blocks up one row at a time, and the driver receives ``cells``
    numbers in all, however large ``df`` is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        add, counts = make(), np.zeros(cells, dtype=np.int64)
        for batch in in_pieces(batches):
            add(batch, counts)
        for start in range(0, cells, _BLOCK):
            block = counts[start : start + _BLOCK]
            if block.any():
                yield pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int64()), "counts": pa.array([block.tobytes()], pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                block = np.frombuffer(counts, dtype=np.int64)
                sums[start] = sums[start] + block if start in sums else block
        if sums:
            yield pa.RecordBatch.from_pydict({"start": pa.array(list(sums), pa.int64()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    schema = "start bigint, counts binary"
    blocks = df.mapInArrow(tidy(count), schema).repartition("start").mapInArrow(add_up, schema).collect()
    total = np.zeros(cells, dtype=np.int64)
    for start, counts in blocks:
        total[start : start + _BLOCK] = np.frombuffer(counts, dtype=np.int64)
    return total
