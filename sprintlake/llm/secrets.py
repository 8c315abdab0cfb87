"""Secret scan: credentials in whole texts, by pattern and by the entropy of random-looking strings.

Three patterns find credentials that announce themselves: assignments, access keys and long hex
strings. Random strings without such a mark are found by sliding a window over every candidate
string and keeping the Shannon entropy of its characters up to date by incremental counts. Each
character class has its own threshold, because a random hex string holds less entropy than a random
mixed one. A window is held to the threshold of its own characters, so that a hex value is found behind
a name or in an address as well as alone. Allow-listed strings (UUIDs, plain numbers, placeholders,
addresses of files) are not reported by the entropy rule.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGN_MIN, _ACCESS_MIN = 6, 20

WINDOW = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
# Runs of each character class, with the least entropy in bits of a window that counts as random.
_CLASSES = (
    (re.compile(rf"[0-9a-fA-F]{{{WINDOW},}}"), 3.0),
    (re.compile(rf"[a-z0-9]{{{WINDOW},}}"), 3.6),
    (re.compile(rf"[A-Z0-9]{{{WINDOW},}}"), 3.6),
    (_CANDIDATE, 3.9),
)
_ALLOWED = re.compile(
    r"[0-9_+/=-]+"  # numbers, dates, ruled lines
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|.*(example|placeholder|changeme|your[_-]?(key|token)|x{6,}|0{8,}|12345678|abcdefgh).*"
    r"|/*[A-Za-z_-]*(/[A-Za-z0-9_-]{0,16})+/*"  # paths of short names
    r"|[A-Za-z]+([_-][A-Za-z]+)*[_-]?[0-9]{1,4}",  # numbered names
    re.I,
)
_TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_part(text: str, least: float) -> tuple[int, int] | None:
    """Start and end of the stretch covered by windows of `text` holding at least `least` bits a character."""
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    bound = WINDOW * (math.log2(WINDOW) - least)
    for i, char in enumerate(text):
        if i >= WINDOW:
            gone = text[i - WINDOW]
            n = counts[gone]
            total += _TERMS[n - 1] - _TERMS[n]
            counts[gone] = n - 1
        n = counts.get(char, 0)
        total += _TERMS[n + 1] - _TERMS[n]
        counts[char] = n + 1
        if i >= WINDOW - 1 and total <= bound:
            first = i + 1 - WINDOW if first is None else first
            last = i + 1
    return None if first is None else (first, last)


def random_parts(string: str) -> list[tuple[int, int]]:
    """Start and end of the random-looking stretches of a candidate string, apart from each other."""
    if string.isalpha() or _ALLOWED.fullmatch(string):
        return []
    parts = []
    for chars, least in _CLASSES:
        for run in chars.finditer(string):
            part = None if _ALLOWED.fullmatch(run[0]) else random_part(run[0], least)
            if part and any(c.isdigit() for c in run[0][slice(*part)]):
                parts.append((run.start() + part[0], run.start() + part[1]))
    apart: list[tuple[int, int]] = []
    for start, end in sorted(parts):
        if apart and start <= apart[-1][1]:
            start, end = apart[-1][0], max(end, apart.pop()[1])
        apart.append((start, end))
    return apart


def _blanked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with blanks in place of `spans`, so that all other characters keep their positions."""
    if not spans:
        return text
    kept, at = [], 0
    for start, end in sorted((start, end) for _, start, end in spans):
        kept += text[at:start], " " * (end - max(at, start))
        at = max(at, end)
    return "".join([*kept, text[at:]])


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of one text in code points, by start, then in the order of KINDS."""
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _ASSIGN_MIN]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= _ACCESS_MIN]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(_blanked(text, found)):
        found += [("entropy", m.start() + start, m.start() + end) for start, end in random_parts(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series(
            [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in batch], dtype=object
        )


def secret_spans(text: Column | str) -> Column:
    """Secrets of a text column as an array of (kind, start, end).

    Positions count code points and `end` is exclusive. Null and empty texts give an empty array.
    What a pattern already reports is not reported again by its entropy; the rest of the same string is
    scanned on its own.
    """
    return F.pandas_udf(_spans, SPANS_TYPE)(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        count("entropy"),
    )
