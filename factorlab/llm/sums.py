"""Sums of numpy arrays of one size that tasks make."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 16


SCHEMA = "part int, data binary"


def sliced(values: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """An array of doubles as rows of ``SCHEMA``, one for each slice."""
    parts = [p.tobytes() for p in np.array_split(values.ravel(), SLICES)]
    return pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())


def total(rows: DataFrame) -> np.ndarray:
    """Sum of all arrays in a table of slices; empty without rows.

    Slices are added in parallel, each in one task that holds one piece per array.
    """

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        summed = sum(np.frombuffer(d) for d in rows["data"])
        return pd.DataFrame({"part": rows["part"][:1], "data": [summed.tobytes()]})

    summed = rows.groupBy("part").applyInPandas(add, SCHEMA).toPandas().sort_values("part")
    return np.frombuffer(b"".join(summed["data"]))


def total_of_tasks(texts: DataFrame, measure: Callable[[Iterator[pa.Array]], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``measure``, which takes all of a task's batches of the table's one text column, over all tasks.

    Each task sends a whole array, so the table should have few partitions.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([*sliced(measure(batch.column(0) for batch in batches))], ["part", "data"])

    summed = total(texts.mapInArrow(partial, SCHEMA))
    return summed.reshape(shape) if len(summed) else np.zeros(shape)
