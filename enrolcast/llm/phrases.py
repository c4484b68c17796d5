"""Phrase collocations: suffixes routed by their leading words, counted by multikey quicksort.

A suffix is a word with the words behind it, as far as the longest phrase
reaches and the piece of text goes on.  Suffixes that begin with the same two
words meet in one bucket, where a three-way quicksort splits them word by
word.  The size of an equal part is the count of the phrase that its members
begin with; parts too small to hold a frequent phrase are left unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrolcast.llm.texts import cut_words, lowered, mix, pinned

LONGEST = 3
LEAST = 10
#: A phrase goes when a longer one around it is at least so frequent, in percent.
COVERED = 50
TOP = 2000

_ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_GAPS = _ENDS_PIECE | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
#: Suffixes in a bucket, on average.
_BUCKET = 1 << 20
#: Suffixes that a task gathers before it adds up equal ones and sends them on.
_FLUSH = 1 << 20
#: Cells of words whose counts bound the frequency of a pair; this many numbers reach every task.
_CELL_BITS = 16
#: Parts up to this size are sorted at once.
_SMALL = 1 << 12
_SEEDS = 4


def _numbered(batch: pa.RecordBatch, seed: int):
    """Words of the batch as numbers that differ between languages; 0 stands for no word."""
    langs = batch["lang_id"].to_numpy().view(np.uint64)
    for part in cut_words(batch["text"], _GAPS, 0x9E3779B97F4A7C15 + 2 * seed):
        texts = np.repeat(np.arange(part.first, part.first + len(part.edges) - 1), np.diff(part.edges))
        yield part, texts, np.maximum(mix(part.hashes ^ langs[texts]), np.uint64(1))


def _vocabulary(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts, words in _numbered(batch, seed):
                keys, at, counts = np.unique(words, return_index=True, return_counts=True)
                names = [lowered(part.raw[a:b]) for a, b in zip(part.starts[at], part.ends[at], strict=True)]
                yield pa.record_batch(
                    {
                        "key": pa.array(keys.view(np.int64)),
                        "lang": batch["lang"].take(pa.array(texts[at])),
                        "word": pa.array(names, pa.binary()).cast(pa.string()),
                        "n": pa.array(counts),
                    }
                )

    return run


def _bucket_of(suffixes: np.ndarray, buckets: int, cells: np.ndarray, size: int) -> np.ndarray:
    """Bucket by the two leading words; pairs that may be too many for one go on by their third word.

    ``size`` is what a bucket should hold.  Buckets from ``buckets`` on hold
    such parts of pairs.
    """
    shift = np.uint64(64 - _CELL_BITS)
    parts = np.minimum(cells[suffixes[:, 0] >> shift], cells[suffixes[:, 1] >> shift]) // size
    pair = mix(suffixes[:, 0] * np.uint64(3) + suffixes[:, 1])
    third = suffixes[:, 2] if suffixes.shape[1] > 2 else np.uint64(0)
    spread = mix(pair + mix(third + np.uint64(1)) % (parts.astype(np.uint64) + np.uint64(1)))
    return np.where(parts > 0, spread % np.uint64(buckets) + np.uint64(buckets), pair % np.uint64(buckets)).astype(np.int32)


def _suffixes(seed: int, longest: int, buckets: int, cells: np.ndarray, size: int):
    """Distinct suffixes of two words and more with their counts, one packed row for each bucket."""

    def packed(rows: np.ndarray) -> pa.RecordBatch:
        bucket, mark = _bucket_of(rows, buckets, cells, size), np.zeros(len(rows), np.uint64)
        for k in range(longest):
            mark = mix(mark * np.uint64(3) + rows[:, k])
        order = np.lexsort((mark, bucket))
        rows, bucket = rows[order], bucket[order]
        # Suffixes that merely share a mark stay apart; their counts add up later.
        heads = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)]))
        counts = np.diff(np.append(heads, len(rows))).astype(np.int32)
        rows, bucket = rows[heads], bucket[heads]
        first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        spans = list(zip(first, np.append(first[1:], len(rows)), strict=True))
        return pa.record_batch(
            {
                "bucket": pa.array(bucket[first]),
                "suffixes": pa.array([rows[a:b].tobytes() for a, b in spans], pa.binary()),
                "counts": pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for part, texts, words in _numbered(batch, seed):
                if len(words) < 2:
                    continue
                ended = np.concatenate([[0], np.cumsum(_ENDS_PIECE[part.raw])])
                goes_on = (ended[part.starts[1:]] == ended[part.ends[:-1]]) & (texts[1:] == texts[:-1])
                rows = np.zeros((len(words), longest), np.uint64)
                rows[:, 0], rows[:-1, 1] = words, words[1:] * goes_on
                for k in range(2, longest):
                    rows[:-1, k] = rows[1:, k - 1] * goes_on
                held.append(rows[rows[:, 1] > 0])
                n += len(held[-1])
                if n >= _FLUSH:
                    yield packed(np.concatenate(held))
                    held, n = [], 0
        if n:
            yield packed(np.concatenate(held))

    return run


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, least: int, least_pair: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of two words and more that begin at least ``least`` suffixes (pairs: ``least_pair``), with their counts.

    Multikey quicksort: each part is split around one member's word into
    smaller, equal and greater, and the equal part goes on with the next word.
    Small parts are sorted at once.
    """
    longest = suffixes.shape[1]
    open_parts = [(np.arange(len(suffixes)), 0)]
    while open_parts:
        part, depth = open_parts.pop()
        enough = least_pair if depth < 2 else least
        if counts[part].sum() < enough:
            continue
        if len(part) <= _SMALL:
            order = np.lexsort([suffixes[part, k] for k in reversed(range(depth, longest))])
            rows, sizes = suffixes[part[order]], counts[part[order]]
            new = np.zeros(len(rows), bool)
            new[0] = True
            for k in range(depth, longest):
                new[1:] |= rows[1:, k] != rows[:-1, k]
                heads = np.flatnonzero(new)
                totals = np.add.reduceat(sizes, heads)
                if k and len(good := np.flatnonzero((totals >= (least_pair if k < 2 else least)) & (rows[heads, k] > 0))):
                    yield rows[heads[good], : k + 1], totals[good]
            continue
        words = suffixes[part, depth]
        pivot = words[len(words) // 2]
        open_parts += [(side, depth) for side in (part[words < pivot], part[words > pivot]) if len(side)]
        equal = part[words == pivot]
        total = counts[equal].sum()
        if pivot == 0 or total < enough:
            continue
        if depth:
            yield suffixes[equal[:1], : depth + 1], np.array([total])
        if depth + 1 < longest:
            open_parts.append((equal, depth + 1))


def _counted(longest: int, least: int, buckets: int):
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        suffixes = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in rows["suffixes"]]).reshape(-1, longest)
        counts = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in rows["counts"]]).astype(np.int64)
        phrases, totals = [], []
        # A pair spread over several buckets may be frequent only in all of them together.
        for words, n in frequent_prefixes(suffixes, counts, least, least if key[0].as_py() < buckets else 1):
            phrases += words.view(np.int64).tolist()
            totals += n.tolist()
        return pa.table({"words": pa.array(phrases, pa.list_(pa.int64())), "a": pa.array(totals, pa.int64())})

    return run


def _word_table(docs: DataFrame) -> tuple[int, DataFrame]:
    """A seed under which all words differ in their numbers, and (key, lang, word, n) of each word."""
    for seed in range(_SEEDS):
        rows = docs.mapInArrow(_vocabulary(seed), "key long, lang string, word string, n long")
        words = pinned(rows.groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))
        if words.groupBy("key").count().where("count > 1").isEmpty():
            return seed, words
    raise ValueError("different words share a number under every seed")


def _scored(phrases: DataFrame, singles: DataFrame) -> DataFrame:
    """Counts of both halves at the cut that holds the phrase together least."""
    known = phrases.union(singles)
    cut = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1),
        lambda k: F.struct(k.alias("k"), F.slice("words", 1, k).alias("left"), F.slice("words", k + 1, F.size("words")).alias("right")),
    )
    cuts = phrases.select("words", "a", F.explode(cut).alias("cut")).select("words", "a", "cut.*")
    cuts = cuts.join(known.toDF("left", "l"), "left").join(known.toDF("right", "r"), "right")
    a, left, right = (f"cast({c} as decimal(16, 0))" for c in "alr")
    score = F.expr(f"cast(1000000 as decimal(7, 0)) * {a} * {a} div ({left} * {right})")
    return cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("words", "a", "cut.*")


def _covering(phrases: DataFrame) -> DataFrame:
    """Count of the most frequent longer phrase around each phrase that has one."""
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: F.slice("words", at, n)),
        )
    )
    longer = phrases.where(F.size("words") > 2)
    return longer.select(F.explode(inner).alias("words"), "a").groupBy("words").agg(F.max("a").alias("around"))


def collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST, covered: int = COVERED, top: int = TOP
) -> DataFrame:
    """The phrases of each language whose words hold together most (columns ``text`` and ``lang``).

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends
    and into words at blanks and tabs.  A phrase has 2 to ``longest`` words of
    one piece and occurs at least ``least`` times.  Its score compares its
    count ``a`` with those of its two parts ``l`` and ``r`` at the weakest cut:
    1,000,000 a^2 / (l r), rounded down.  Phrases inside a longer one that is
    at least ``covered`` percent as frequent are left out.

    Returns lang, rank (1 to ``top``), phrase, a, l, r, n (words of the
    language) and score.  A NULL language counts as ``und``, NULL and empty
    texts have no words, repeated rows count each time, and no rows give no
    phrases.  A text of any length is read whole.
    """
    docs = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    docs = docs.withColumn("lang_id", F.xxhash64("lang"))
    seed, words = _word_table(docs)
    cells = np.zeros(1 << _CELL_BITS, np.int64)
    found = words.groupBy(F.shiftrightunsigned("key", 64 - _CELL_BITS).alias("cell")).agg(F.sum("n").alias("n")).toArrow()
    cells[found["cell"].to_numpy()] = found["n"].to_numpy()
    buckets = int(cells.sum()) // _BUCKET + 1

    routed = docs.mapInArrow(_suffixes(seed, longest, buckets, cells, _BUCKET), "bucket int, suffixes binary, counts binary")
    parts = routed.groupBy("bucket").applyInArrow(_counted(longest, least, buckets), "words array<long>, a long")
    phrases = pinned(parts.groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= least))
    scored = _scored(phrases, words.where(F.col("n") >= least).select(F.array("key"), "n"))
    left = scored.join(_covering(phrases), "words", "left").where(F.expr(f"around is null or 100 * around < {covered} * a"))

    spelled = left.select("*", F.posexplode("words").alias("at", "key")).join(words.select("key", "lang", "word"), "key")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    named = spelled.groupBy("words", "a", "l", "r", "score", "lang").agg(phrase.alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of every text of the ``documents`` table."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
