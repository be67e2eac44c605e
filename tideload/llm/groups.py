"""Groups of rows handed to Python many at a time, from partitions sorted by their key."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_groups(rows: DataFrame, key: str, function: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """Call ``function`` with tables of whole groups of the long column ``key``, and where each group starts.

    The starts end with the table's length.  Callers bound the size of a group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if open_rows and (last or open_rows[0].column(key)[0].as_py() != keys[0]):
                yield from whole(open_rows + [batch.slice(0, last)])
                open_rows = []
            elif last:
                yield from whole([batch.slice(0, last)])
            open_rows.append(batch.slice(last))
        if open_rows:
            yield from whole(open_rows)

    def whole(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table.column(key).to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        yield from function(table, starts)

    return rows.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(run, schema)


def binary_matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """A column of equally long binaries as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


class Labels:
    """Component labels of a group's members; the label is the least member linked so far."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def link(self, one: int, others: np.ndarray) -> None:
        found = np.unique(self.of[np.append(others, one)])
        if len(found) > 1:
            self.of[np.isin(self.of, found)] = found[0]
