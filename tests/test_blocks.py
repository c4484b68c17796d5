"""Blocks of rows: every value comes back, and an array keeps its row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from enrolcast.operators.blocks import BLOCK_ROWS, pack, unpack

TYPES = {"id": np.int64, "codes": np.int32, "bag": np.bool_}


def test_blocks_hold_every_row_once(spark):
    n = 3 * BLOCK_ROWS + 5
    rows = spark.range(n).select("id", F.array(F.col("id") % 7, F.col("id") % 5).alias("codes"), F.array(F.col("id") % 2 == 0).alias("bag"))
    packed = pack(rows, TYPES).toArrow()
    assert max(packed["n"].to_pylist()) <= BLOCK_ROWS and len(packed) < n / 100
    blocks = list(unpack(packed.to_batches(), TYPES))
    ids, codes, bag = (np.concatenate([block[c] for block in blocks]) for c in TYPES)
    assert sorted(ids[:, 0]) == list(range(n))
    assert (codes == np.hstack([ids % 7, ids % 5])).all() and (bag == (ids % 2 == 0)).all()


def test_no_rows_give_no_blocks(spark):
    assert pack(spark.range(0), {"id": np.int64}).count() == 0
