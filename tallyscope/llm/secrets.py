"""Credentials in texts: a keyword automaton, anchored patterns at its hits, then checksums.

Long runs of hexadecimal digits have no keyword and are searched for directly.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.llm.words import parts

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

# Keywords at which a pattern of each kind can begin, in lower case.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
KINDS = ("assign", "access", "hex", "checked")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_holds(body: str, digits: str) -> bool:
    """Whether the last six characters of a token are the CRC-32 of the rest in base 62."""
    value = 0
    for c in digits:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for word in keywords:
            automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def same_length_lower(text: str) -> str:
    """Lower case, with every character at its old position."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def find_secrets(text: str | None, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each finding, ordered by start, then kind.

    Findings of one kind never overlap.  Offsets count code points.  A null
    text has none.
    """
    if not text:
        return []
    found = []
    free = dict.fromkeys(KINDS, 0)
    for last, (length, kind) in automaton.iter(same_length_lower(text)):
        start = last - length + 1
        if start < free[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start)
        if not match:
            continue
        free[kind] = match.end()
        valid = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16,
                 "checked": lambda m: checksum_holds(m[1], m[2])}[kind]
        if valid(match):
            found.append((kind, start, match.end()))
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def masked(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each stretch of findings replaced by [secret]."""
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def with_secrets(texts: DataFrame, text: str = "text", mask: bool = False) -> DataFrame:
    """Add `secrets`, an array of (kind, start, end); with `mask`, replace them in the text instead.

    Null texts have no findings and stay null.  A column already named
    `secrets` is replaced when findings are added.
    """
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = keyword_automaton()

        def result(texts: list[str | None]) -> pa.Array:
            found = [find_secrets(t, automaton) for t in texts]
            if mask:
                return pa.array([masked(t, f) for t, f in zip(texts, found, strict=True)], pa.string())
            return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in f] for f in found], pa.list_(SPAN))

        for batch in batches:
            yield pa.concat_arrays([result(part.to_pylist()) for part in parts(batch)] or [result([])])

    if mask:
        return texts.withColumn(text, F.arrow_udf(scan, "string")(F.col(text)))
    kind = "array<struct<kind:string,start:long,end:long>>"
    return texts.withColumn("secrets", F.arrow_udf(scan, kind)(F.col(text)))
