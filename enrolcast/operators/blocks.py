"""Blocks of rows: the columns of a few thousand rows as binary arrays.

Trainers read the same rows hundreds of times.  As blocks they reach NumPy by
copying bytes, without a conversion of every value on every pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Most rows of a block.
BLOCK_ROWS = 4096


def pack(rows: DataFrame, types: Mapping[str, type]) -> DataFrame:
    """The columns named in ``types``, numbers or arrays of one length, as blocks of values of that NumPy type.

    The rows are dealt evenly to one task for each core.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                yield pa.record_batch({"n": pa.array([len(part)], pa.int32()), **{c: pa.array([_bytes(part[c], kind)], pa.binary()) for c, kind in types.items()}})

    dealt = rows.select(*types).repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInArrow(run, ", ".join(["n int", *[f"{c} binary" for c in types]]))


def _bytes(column: pa.Array, kind: type) -> bytes:
    values = column.flatten() if pa.types.is_list(column.type) else column
    return values.to_numpy(zero_copy_only=False).astype(kind).tobytes()


def unpack(batches: Iterator[pa.RecordBatch], types: Mapping[str, type]) -> Iterator[dict[str, np.ndarray]]:
    """Each block's columns as arrays [row, place]."""
    for batch in batches:
        for k, n in enumerate(batch["n"].to_pylist()):
            yield {c: np.frombuffer(batch[c][k].as_buffer(), kind).reshape(n, -1) for c, kind in types.items()}
