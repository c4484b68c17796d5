"""Small invented documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n)]
    return "".join(w + (".\n" if k % 12 == 11 else " ") for k, w in enumerate(words))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Frame of (doc_id, text, lang, source) rows with two more columns whose names operators also use."""

    def make(rows):
        return spark.createDataFrame([(*row, len(row[1] or ""), "s", "x") for row in rows], COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    base = [(k, prose(k, 80), "en", f"src{k % 3}") for k in range(30)]
    return [
        *base,
        (40, None, "en", "src0"),
        (41, "", None, "src1"),
        (42, " \t\n ", "en", None),
        (43, "one two", "fr", "src1"),
        (44, prose(44, 20_000), "en", "src2"),
        (45, "é" * 5_000, "fr", "src2"),
        (None, prose(99, 70), "en", "src0"),
        (3, base[3][1], "en", "src0"),
        (46, base[5][1], "en", "src2"),
    ]
