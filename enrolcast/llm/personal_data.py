"""Personal data in texts, also where it is disguised, with its place in the original text.

Transducers rewrite a text step by step: lookalike characters to ASCII,
spelled digits to figures, and "at" and "dot" in disguise to signs.  Each
keeps a list of its edits, so that what is found in the rewritten text maps
back to the characters it came from.
"""

from __future__ import annotations

import bisect
import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
#: Digits by name in English, German, French and Spanish, from zero to nine.
DIGIT_NAMES = (
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"),
    ("null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"),
    ("zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"),
    ("cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"),
)
#: Cyrillic and Greek letters that look like ASCII ones; other lookalikes follow from Unicode itself.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXo", strict=True))
#: Endings that make spelled words after a bare "at" a mail address.
DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "eu", "uk", "de", "fr", "es", "ch", "at", "us", "ca")

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is read as a whole, so that no start inside it is tried again.
_IP = re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_Spans = list[tuple[int, int]]


def _emails(text: str) -> _Spans:
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, end))
        else:
            end = at + 1
        at = text.find("@", end)
    return found


def _is_ip(match: str) -> bool:
    parts = [part.lstrip("0") for part in match.split(".")]
    return len(parts) == 4 and all(len(part) < 4 and int(part or 0) < 256 for part in parts)


def _digits(match: str) -> list[int]:
    return [int(c) for c in match if c in string.digits]


def _is_card(match: str) -> bool:
    if len(match) > 2 * 19:
        return False
    digits = _digits(match)[::-1]
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(match.count, string.digits)) <= 15


def identifiers(text: str) -> dict[str, _Spans]:
    """Places of plain mail addresses, IPv4 addresses, card numbers and phone numbers."""
    tests = {"ip": (_IP, _is_ip), "card": (_CARD, _is_card), "phone": (_PHONE, _is_phone)}
    found = {kind: [m.span() for m in pattern.finditer(text) if test(m[0])] for kind, (pattern, test) in tests.items()}
    return {"email": _emails(text), **found}


class Rewritten:
    """A text after the edits of one transducer (only inside ``spans``, if given), and the way back."""

    def __init__(self, text: str, pattern: re.Pattern, replace: Callable[[re.Match], str], spans: _Spans | None = None):
        parts, self.edits, done, length = [], [], 0, 0
        for match in chain.from_iterable(pattern.finditer(text, *span) for span in (spans if spans is not None else [()])):
            start, end = match.span()
            new = replace(match)
            length += start - done
            self.edits.append((length, length + len(new), start, end))
            parts += [text[done:start], new]
            length, done = length + len(new), end
        self.text = "".join([*parts, text[done:]]) if parts else text

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Span of the characters that the span of the new text came from."""
        return self._place(start)[0], self._place(end - 1)[1]

    def _place(self, at: int) -> tuple[int, int]:
        k = bisect.bisect_right(self.edits, at, key=lambda edit: edit[0]) - 1
        # Edits that left nothing behind hold no character.
        while k >= 0 and self.edits[k][0] == self.edits[k][1] > at:
            k -= 1
        if k < 0:
            return at, at + 1
        new_start, new_end, old_start, old_end = self.edits[k]
        return (old_start, old_end) if at < new_end else (old_end + at - new_end, old_end + at - new_end + 1)


class Transducers:
    """The three rewriting steps.  Each looks for cheap signs of its work first."""

    def __init__(self):
        self.letters = dict(LOOKALIKES)
        for code in range(0x80, 0x20000):
            char = chr(code)
            if unicodedata.category(char) == "Cf":
                self.letters[char] = ""
            elif (value := unicodedata.decimal(char, None)) is not None:
                self.letters[char] = str(value)
            elif len(plain := unicodedata.normalize("NFKC", char)) == 1 and plain.isascii():
                self.letters[char] = plain

        self.digits = {name: str(k) for row in DIGIT_NAMES for k, name in enumerate(row)}
        digit = f"(?:{'|'.join(sorted(self.digits, key=len, reverse=True))})"
        # Three names in a row at least: "un" and "six" alone are everyday words.
        self.run = re.compile(rf"\b(?:plus[ -])?{digit}(?:[ -]{digit}){{2,}}\b", re.IGNORECASE)
        self.name = re.compile(r"([^\W\d_]+)[ -]?")

        dot = r"(?:dot|punkt|punto)"
        self.hidden = re.compile(rf"[(\[{{<]\s*+(?:at|arroba|@|{dot}|\.)\s*+[)\]}}>]", re.IGNORECASE)
        # A bare "at" needs a spelled domain behind it, a bare "dot" letters or figures around it.
        domain = rf"[a-z0-9-]+(?:(?:\s+{dot}\s+|\.)[a-z0-9-]+)*\s+{dot}\s+(?:{'|'.join(DOMAINS)})\b"
        self.signs = re.compile(
            rf"(?<=[a-z0-9])(?:\s*+[(\[{{<]\s*+(?:(?P<at>at|arroba|@)|{dot}|\.)\s*+[)\]}}>]\s*+"
            rf"|\s++(?P<bare>at|arroba)\s++(?={domain})|\s++{dot}\s++(?=[a-z0-9]))",
            re.IGNORECASE,
        )

    def steps(self, text: str) -> list[Rewritten]:
        """The steps that change something, in their order."""
        steps = []

        def rewrite(pattern: re.Pattern, replace: Callable[[re.Match], str], spans: _Spans | None = None) -> str:
            step = Rewritten(steps[-1].text if steps else text, pattern, replace, spans)
            if step.edits:
                steps.append(step)
            return step.text

        now = text
        if odd := not text.isascii() and self.letters.keys() & set(text):
            now = rewrite(re.compile(f"[{re.escape(''.join(sorted(odd)))}]"), lambda m: self.letters[m[0]])
        words = now.lower().replace("-", " ").split()
        if b"\1\1\1" in bytes(map(self.digits.__contains__, words)):
            now = rewrite(self.name, lambda m: self.digits.get(m[1].lower(), "+"), [m.span() for m in self.run.finditer(now)])
        if not {"dot", "punkt", "punto"}.isdisjoint(words) or self.hidden.search(now):
            rewrite(self.signs, lambda m: "@" if m["at"] or m["bare"] else ".")
        return steps


_transducers = cache(Transducers)


def disguised(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifiers that show only after rewriting: kind, start and end in the original text."""
    steps = _transducers().steps(text)
    if steps:
        for kind, spans in identifiers(steps[-1].text).items():
            for start, end in spans:
                for step in reversed(steps):
                    start, end = step.source(start, end)
                yield kind, start, end


def text_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All identifiers (kind, start, end, plain) by kind and start; offsets count code points."""
    plain = identifiers(text)
    found = {(kind, *span): True for kind, spans in plain.items() for span in spans}
    for kind, start, end in disguised(text):
        # The last plain span that begins at or before this one is the only one that may hold it.
        k = bisect.bisect_right(plain[kind], start, key=lambda span: span[0]) - 1
        if k < 0 or plain[kind][k][1] < end:
            found.setdefault((kind, start, end), False)
    return [(*key, found[key]) for key in sorted(found, key=lambda key: (KINDS.index(key[0]), *key[1:]))]


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))


@F.arrow_udf(T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("plain", "boolean")))
def personal_data(texts: pa.Array) -> pa.Array:
    """Personal data of each whole text, as spans of code points (end exclusive).

    ``plain`` spans match as they are written; the others are disguised.  NULL
    and empty texts have none.
    """
    return pa.array([text_spans(text.as_py() or "") for text in texts], _FOUND)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every row of ``documents``; counts and digest take plain spans only."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", personal_data("text").alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
