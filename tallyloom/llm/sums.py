"""Sums of vectors that tasks make of their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(docs: DataFrame, length: int, gather: Callable[[Iterator[pd.DataFrame]], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of the vectors that ``gather`` makes of their documents.

    Spark adds the vectors up place by place, so the driver receives one
    vector, however many tasks there are.
    """
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vector = gather(batches)
        used = np.flatnonzero(vector)
        yield pd.DataFrame({"place": used, "amount": vector[used].astype(np.float64)})

    total = np.zeros(length)
    sums = docs.mapInPandas(emit, "place long, amount double").groupBy("place").agg(F.sum("amount").alias("amount"))
    found = sums.toPandas()
    total[found["place"].to_numpy(np.int64)] = found["amount"].to_numpy(np.float64)
    return total
