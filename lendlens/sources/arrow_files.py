"""Parquet files that tasks write column by column.

Spark's own writer takes one value at a time. Where a table consists of a few
values repeated many times, Arrow builds and encodes whole columns at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def can_write(folder: str) -> bool:
    """Whether Arrow knows the kind of store that holds the folder."""
    try:
        fs.FileSystem.from_uri(folder)
    except (pa.ArrowException, OSError):
        return False
    return True


def write_tables(
    rows: DataFrame, folder: str, schema: T.StructType, tables: Callable[[pa.RecordBatch], Iterable[pa.Table]]
) -> None:
    """Write the tables made from each batch of ``rows`` to a new folder, one file per task.

    ``tables`` gives the columns of ``schema`` in its order. A file gets its
    final name when it is complete, and a repeated task replaces it; Spark does
    not read the unfinished files that a lost task leaves.
    """
    # Makes the folder, and gives a table without rows its columns.
    rows.sparkSession.createDataFrame([], schema).write.parquet(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (table for batch in batches for table in tables(batch))
        first = next(made, None)
        if first is None:
            return
        store, path = fs.FileSystem.from_uri(folder)
        unfinished = f"{path}/_{uuid.uuid4().hex}"
        written = 0
        with pq.ParquetWriter(unfinished, first.schema, filesystem=store, store_schema=False) as file:
            for table in chain([first], made):
                file.write_table(table)
                written += table.num_rows
        store.move(unfinished, f"{path}/rows-{TaskContext.get().partitionId():05d}.parquet")
        yield pa.RecordBatch.from_pydict({"written": [written]})

    rows.mapInArrow(write, "written long").collect()
