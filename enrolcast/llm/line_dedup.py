"""Lines repeated across documents, dropped by per-document keep bitmaps."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrolcast.llm.texts import BLANKS, pinned

MIN_CHARS = 40
MIN_DOCS = 5

_KEYS = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "doc_id": pa.int64(), "text_id": pa.int64(), "n_lines": pa.int32(), "places": pa.list_(pa.int32())}
)
_NO_ID = np.iinfo(np.int64).min


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each distinct long line of each text: its 128-bit hash and its places."""
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text_id, text in zip(*(batch[c] for c in ("doc_id", "text_id", "text")), strict=True):
            lines, places = (text.as_py() or "").split("\n"), {}
            for k, line in enumerate(lines):
                if len(key := line.strip(BLANKS)) >= MIN_CHARS:
                    places.setdefault(key.encode().lower(), []).append(k)
            for key, at in places.items():
                code = hashlib.blake2b(key, digest_size=16).digest()
                a, b = (int.from_bytes(part, "little", signed=True) for part in (code[:8], code[8:]))
                rows.append((a, b, doc_id.as_py(), text_id.as_py(), len(lines), at))
            if len(rows) > 20_000:
                yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=_KEYS)
                rows = []
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows, strict=True))), schema=_KEYS)


def _with_docs(rows: pa.Table, docs: np.ndarray | None) -> list[pa.RecordBatch]:
    """Rows of a key that may go on elsewhere carry document counts, settled ones lose their key."""
    if docs is None:
        docs, none = np.zeros(len(rows), np.int64), pa.nulls(len(rows), pa.int64())
        rows = rows.set_column(0, "a", none).set_column(1, "b", none)
    return rows.append_column("docs", pa.array(docs, pa.int64())).combine_chunks().to_batches()


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted lines; the first document of a key keeps it, the others drop it.

    Only the first and the last key of a partition can go on in a neighbour.
    Their undecided rows are returned with the key and the number of
    documents they stand for; of all other keys only rows to drop come back.
    """
    edge_key = before = held = None
    gone = 0  # documents of the held key that were dropped already
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        if held:
            table = pa.concat_tables([held, table])
        a, b = (table[c].to_numpy() for c in "ab")
        ids = table["doc_id"].fill_null(_NO_ID).to_numpy()
        edge_key = edge_key or (a[0], b[0])
        starts = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        new = starts | np.concatenate([[True], ids[1:] != ids[:-1]])
        new[0] = bool(held) or before != (a[0], b[0], ids[0])
        before = a[-1], b[-1], ids[-1]

        run, order = np.cumsum(starts) - 1, np.cumsum(new)
        heads = np.flatnonzero(starts)
        rank = order - order[heads][run]
        docs = np.add.reduceat(new.astype(np.int64), heads)
        docs[0] += gone
        common = docs[run] >= MIN_DOCS
        edge = (a == edge_key[0]) & (b == edge_key[1])
        last = (run == run[-1]) & ~edge
        yield from _with_docs(table.filter(pa.array(edge)), new[edge])
        yield from _with_docs(table.filter(pa.array(~edge & common & (rank > 0))), None)
        held = table.filter(pa.array(last & (~common | (rank == 0))))
        gone = int(docs[-1]) - 1 if common[-1] and len(held) else 0
    if held:
        ids = held["doc_id"].fill_null(_NO_ID).to_numpy()
        yield from _with_docs(held, np.concatenate([[1 + gone], ids[1:] != ids[:-1]]))


@F.pandas_udf(T.BinaryType())
def _bitmap(n_lines: pd.Series, places: pd.Series) -> pd.Series:
    """Compressed bits, one for each line: 1 keeps it."""
    out = []
    for n, dropped in zip(n_lines, places, strict=True):
        keep = np.ones(n, bool)
        keep[np.asarray(dropped)] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pd.Series(out)


@F.pandas_udf(T.StringType())
def _kept_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    out = []
    for text, bitmap in zip(texts, bitmaps, strict=True):
        if bitmap is None:
            out.append(None)
            continue
        lines = text.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
        out.append("\n".join(line for line, k in zip(lines, keep, strict=True) if k))
    return pd.Series(out, dtype=object)


def line_bitmaps(docs: DataFrame) -> DataFrame:
    """Keep bitmaps of the documents that lose lines (columns ``doc_id`` and ``text``).

    Lines are compared without outer blanks and with A-Z in lower case.  A
    line of at least 40 characters found in at least 5 documents stays only in
    the document with the largest doc_id.  Returns doc_id, text_id (a hash of
    the text), n_dropped and keep (zlib-compressed bits, first line first).

    Hashes are partitioned by range over (line, document), so a line that
    fills a large part of the table is spread over many tasks.  A NULL doc_id
    counts as one document below all others; rows that repeat a doc_id count
    as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    lines = texts.mapInArrow(_line_keys, "a long, b long, doc_id long, text_id long, n_lines int, places array<int>")
    order = [F.col("a"), F.col("b"), F.desc("doc_id")]
    marked = pinned(
        lines.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_repeats, "a long, b long, doc_id long, text_id long, n_lines int, places array<int>, docs long")
    )
    rank = F.coalesce("doc_id", F.lit(_NO_ID))
    undecided = marked.where("a is not null")
    # Two keys for each partition at most.
    spread = undecided.groupBy("a", "b").agg(F.sum("docs").alias("n"), F.max(rank).alias("top")).where(F.col("n") >= MIN_DOCS)
    late = undecided.join(F.broadcast(spread), ["a", "b"]).where(rank < F.col("top"))
    columns = ["doc_id", "text_id", "n_lines", "places"]
    dropped = marked.where("a is null").select(*columns).union(late.select(*columns))
    by_doc = dropped.groupBy("doc_id", "text_id").agg(
        F.max("n_lines").alias("n_lines"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")
    )
    return by_doc.select("doc_id", "text_id", F.size("places").cast("long").alias("n_dropped"), _bitmap("n_lines", "places").alias("keep"))


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The documents with n_dropped and kept_text (NULL for a NULL text) under their bitmaps."""
    marks = bitmaps.select(F.col("doc_id").alias("mark_id"), "text_id", "n_dropped", "keep")
    same = docs["doc_id"].eqNullSafe(marks["mark_id"]) & (F.xxhash64(docs["text"]) == marks["text_id"])
    text: Column = docs["text"]
    cut = _kept_lines(F.when(marks["keep"].isNotNull(), text), marks["keep"])
    return docs.join(marks, same, "left").select(
        *[docs[c] for c in docs.columns if c not in ("n_dropped", "kept_text")],
        F.coalesce(marks["n_dropped"], F.lit(0)).alias("n_dropped"),
        F.coalesce(cut, text).alias("kept_text"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after dropping, and the hash of the rest, for every row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = with_kept_lines(docs, line_bitmaps(docs))
    n_lines = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("\n")) + 1
    return cut.select(
        "doc_id", n_lines.cast("long").alias("n_lines"), "n_dropped", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    )
