"""Fixed-size histograms aggregated over an entire DataFrame."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.arrays import split_batches


def count_cells(
    texts: DataFrame,
    get_cells: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_cells: int,
) -> np.ndarray:
    """Count how often `get_cells` yields each cell index over a DataFrame with a `text` column.

    Each task pre-aggregates its partition, so even a frequent cell shuffles only one row per task,
    and at most `n_cells` totals are collected to the driver.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in split_batches(batches):
            for cells in get_cells(batch):
                np.add.at(counts, cells, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    partial_counts = texts.mapInArrow(count_partition, "cell bigint, n bigint")
    sums = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_cells, np.int64)
    totals[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return totals


def sum_cell_weights(
    texts: DataFrame,
    get_row_cell_pairs: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    n_cells: int,
) -> np.ndarray:
    """Like `count_cells`, but each (row, cell) pair adds the row's `weight` to the cell."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(n_cells)
        for batch in split_batches(batches):
            rows, cells = get_row_cell_pairs(batch)
            np.add.at(weights, cells, batch["weight"].to_numpy()[rows])
        nonzero_cells = np.flatnonzero(weights)
        yield pa.record_batch({"cell": nonzero_cells, "weight": weights[nonzero_cells]})

    partial_sums = texts.mapInArrow(sum_partition, "cell bigint, weight double")
    sums = partial_sums.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["weight"].to_numpy(), n_cells)
