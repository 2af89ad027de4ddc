"""Shared steps of the document operators: tables, saved results, sums of arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toponym.session import new_work_path

# Array cells that travel in one row.
_CELLS = 1 << 14


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then read the result in place of computing it again, also
    after an executor is lost.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def summed(df: DataFrame, size: int, add: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """The sum over all rows of an array of ``size`` numbers.

    ``add(batch, total)`` adds a batch's share to ``total``.  Each task sends
    one array, cut into parts; each part is summed by one task, so what is
    sent to any task or to the driver has a fixed size per sender.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            add(batch, total)
        for part in range(0, size, _CELLS):
            cells = total[part : part + _CELLS]
            if cells.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "cells": [cells.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch["part"].to_pylist(), batch["cells"], strict=True):
                values = np.frombuffer(cells.as_buffer(), np.float64)
                totals[part] = totals[part] + values if part in totals else values
        for part, cells in totals.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "cells": [cells.tobytes()]})

    schema = "part long, cells binary"
    out = np.zeros(size)
    for row in df.mapInArrow(partial, schema).repartition("part").mapInArrow(merge, schema).collect():
        out[row.part : row.part + _CELLS] = np.frombuffer(row.cells, np.float64)
    return out


def sent_if_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``df``, marked to be sent whole to all tasks of a join if it has at most ``rows`` rows.

    For narrow tables, such as ids with a number each.  The rows are counted, so
    pass a saved table.
    """
    return F.broadcast(df) if df.count() <= rows else df


def without_documents(documents: DataFrame, ids: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``documents`` less those whose id is in ``ids`` (one column)."""
    gone = saved(ids.toDF("_gone").distinct(), "gone")
    return documents.join(sent_if_small(gone), documents[doc_id] == gone["_gone"], "left_anti")


def hash_share(key: str) -> Column:
    """A number from 0 up to 1 per value of ``key``, spread evenly and the same in every run.

    Rows below a share of ``n / count`` are a sample of about ``n`` rows, picked
    without moving the others.
    """
    return F.pmod(F.xxhash64(key), F.lit(1 << 40)) / F.lit(float(1 << 40))
