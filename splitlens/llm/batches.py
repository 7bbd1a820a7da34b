"""Arrow batches cut small."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_ROWS = 500
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_transfers(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Within it, what is written goes to Python in batches of at most `rows` texts.

    Executors hold a batch outside the heap, next to that of every other running task. The session's
    own setting returns afterwards.
    """
    own = spark.conf.get(SETTING)
    spark.conf.set(SETTING, rows)
    try:
        yield
    finally:
        spark.conf.set(SETTING, own)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, so that what a task makes of a batch stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
