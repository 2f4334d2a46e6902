"""Running Arrow batches through Python code inside tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingscope.tasks import ship_by_value


_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


@contextmanager
def in_steps(spark: SparkSession, split_bytes: int | None = None) -> Iterator[None]:
    """Settings for jobs in steps that store each result.

    Spark deletes a query's shuffle files as soon as it ends: nothing reads them
    again, and they would fill the disks until the driver happens to clean up.
    Batches for Python are small, as their rows hold whole texts or sets.
    ``split_bytes`` sets how much stored data a task reads at most.
    """
    settings = dict(_STEP_SETTINGS)
    if split_bytes is not None:
        settings["spark.sql.files.maxPartitionBytes"] = str(split_bytes)
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def worker_state(name: str, make: Callable[[], object]) -> object:
    """A value that outlives the task in a reused Python worker, made on first use."""
    store = sys.modules.setdefault("filingscope_worker_state", types.ModuleType("filingscope_worker_state"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)


def map_batches(frame: DataFrame, schema: str,
                function: Callable[[pa.RecordBatch], Iterator[dict]]) -> DataFrame:
    """Apply ``function`` to every Arrow batch; it yields dicts of output columns."""
    names = T.StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in (columns[n] for n in names)], names)
            # Arrow would keep freed memory, and workers are reused: give it back.
            pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, schema)


def shared_rows(rows: DataFrame) -> DataFrame:
    """The distinct rows whose first column's value is followed by several
    different values of the second.  All columns are of type long.

    One sort by all columns and one pass in bounded memory, however often a
    value occurs.
    """
    names = rows.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows of the last pair of values are held back: whether they count
        # depends on the next pair.
        held, counts = [np.empty(0, np.int64)] * len(names), False
        for batch in batches:
            table = [np.append(old, column.to_numpy(zero_copy_only=False))
                     for old, column in zip(held, batch.columns, strict=True)]
            if not len(table[0]):
                continue
            new = np.append(True, np.any([column[1:] != column[:-1] for column in table], axis=0))
            table = [column[new] for column in table]
            starts = np.flatnonzero(np.append(True, (table[0][1:] != table[0][:-1]) | (table[1][1:] != table[1][:-1])))
            first = table[0][starts]
            same = first[1:] == first[:-1]
            shared = np.append(counts, same) | np.append(same, False)
            chosen = np.repeat(shared, np.diff(np.append(starts, len(table[0]))))
            chosen[starts[-1]:] = False
            yield pa.RecordBatch.from_arrays([pa.array(column[chosen]) for column in table], names)
            held, counts = [column[starts[-1]:] for column in table], bool(shared[-1])
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in held], names)

    return (rows.select(*[F.col(name).cast("long") for name in names]).repartition(names[0])
            .sortWithinPartitions(*names).mapInArrow(keep, ", ".join(f"{name} long" for name in names)))


ship_by_value(__name__)
