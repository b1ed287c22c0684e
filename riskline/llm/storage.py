"""Intermediate tables in the shared folder, and size-checked broadcasts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.session import ship_package, work_dir

BROADCAST_ROWS = 1_000_000  # narrow rows (a few longs each): at most some tens of MB on each executor


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Computes an input of several later steps once; the files outlive the loss
    of any executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def small_or_shuffled(df: DataFrame, rows: int | None = None, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``most`` rows; otherwise Spark shuffles both sides."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= most else df


def with_workers(df: DataFrame) -> DataFrame:
    """Ship this package to the Python workers that will run its functions over ``df``."""
    ship_package(df.sparkSession)
    return df


def fitted_in_a_task(sample: DataFrame, fit: Callable[[list[dict]], Any]) -> Any:
    """Fit a model on the rows of a bounded sample in one task, and bring only the model to the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit([row for batch in batches for row in batch.to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = with_workers(sample).repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found.model) if found else fit([])  # without rows Spark may run no task
