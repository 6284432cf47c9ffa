"""Findings against plain searches with the same patterns.  All credentials here are made up."""

import random
import re
import zlib

from tallyscope.llm import secrets

WORDS = ["password", "PassWord=", "passwd:", "secret", "token = ", "api_key", "APIKEY", "apİkey", "toKen=abcdefgh",
         "'", '"', " ", "  ", ":", "=", "\n", "AKIA", "akia", "AKIAABCDEFGH12345", "0123456789abcdef", "deadbeef" * 4, "x",
         "hunter2.hunter2", "short", "é", "_", "token=token=tokenvalue1"]


def plain(text):
    found = []
    pattern = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    found += [("assign", *m.span()) for m in re.finditer(pattern, text, re.I | re.A) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda f: (f[1], secrets.KINDS.index(f[0])))


def test_findings_equal_plain_searches():
    draw, automaton = random.Random(1), secrets.keyword_automaton()
    texts = ["".join(draw.choices(WORDS, k=draw.randrange(1, 30))) for _ in range(4000)]
    assert sum(bool(plain(t)) for t in texts) > 500
    for text in texts:
        assert [f for f in secrets.find_secrets(text, automaton) if f[0] != "checked"] == plain(text)


def base62(value):
    digits = ""
    while value:
        value, digit = divmod(value, 62)
        digits = secrets.BASE62[digit] + digits
    return digits.rjust(6, "0")


def test_only_tokens_with_a_right_checksum_count():
    body = "abcdefghijABCDEFGHIJ0123456789"
    good = "ghp_" + body + base62(zlib.crc32(body.encode()))
    automaton = secrets.keyword_automaton()
    assert secrets.find_secrets(f"see {good}.", automaton) == [("checked", 4, 44)]
    assert secrets.find_secrets(f"see ghp_{body}000000.", automaton) == []


def test_tables_with_nulls_and_clashing_columns(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "token = 'abcdefgh12' and token = abcdefgh12", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    found = {r.doc_id: r.secrets for r in secrets.with_secrets(table).collect()}
    assert found[1] == found[2] == [] and [tuple(f) for f in found[3]] == [("assign", 0, 19), ("assign", 25, 43)]
    clean = {r.doc_id: (r.text, r.secrets) for r in secrets.with_secrets(table, mask=True).collect()}
    assert clean == {1: (None, 5), 2: ("", 5), 3: ("[secret]' and [secret]", 5)}
    assert secrets.with_secrets(table.limit(0)).count() == 0
