"""Join helpers for keys that may be NULL.

A NULL key never matches, yet in a shuffled left join every NULL-key row
still hashes to the same partition, so a common NULL (parents without a
contact id, scholars without a scholar id) becomes one oversized task.  For
a single text key the join therefore compares a substitute key: the stored
key when present, else a marker that starts with a NUL character (which no
stored id contains) followed by one of ``spread`` values derived from the
row.  Marker keys match nothing, so the result equals the plain left join,
and the NULL-key rows spread over ``spread`` hash partitions.  Composite keys
need no substitute: a NULL in one part does not collapse the hash of the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NULL_MARKER = "\u0000null:"


def left_join_nullable(
    left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], spread: int = 1024
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on equal (left column, right column) pairs, NULL keys spread out."""
    types = {f.name: f.dataType for f in left.schema.fields}
    if len(pairs) == 1 and isinstance(types[pairs[0][0]], StringType):
        lc, rc = pairs[0]
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(spread)).cast("string")
        key = F.coalesce(left[lc], F.concat(F.lit(NULL_MARKER), bucket))
        return left.join(right, key == right[rc], "left")
    cond = reduce(lambda a, b: a & b, [left[lc] == right[rc] for lc, rc in pairs])
    return left.join(right, cond, "left")
