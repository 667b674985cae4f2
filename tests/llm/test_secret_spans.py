"""Spans of secrets against regular expressions in Python. All keys here are made up for the test."""

from __future__ import annotations

import random
import re

from tallyframe.llm import secrets
from tallyframe.llm.secrets import ACCESS, ASSIGN, HEX, STRING, find_secrets, random_strings

PATTERNS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}


def made_up(seed: int, pieces: int) -> str:
    """Words, hexadecimal strings, keys and assignments, some of them run together."""
    draw = random.Random(seed)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    kinds = [
        lambda: "ordinary é words",
        lambda: f"{draw.getrandbits(128):032x}",
        lambda: "AKIA" + "".join(draw.choices(letters[:26], k=16)),
        lambda: "".join(draw.choices(letters, k=24)),
        lambda: f"Api_Key = '{''.join(draw.choices(letters, k=draw.choice([3, 12, 30])))}'",
    ]
    return "".join(draw.choice(kinds)() + draw.choice([" ", "\n", "", "/"]) for _ in range(pieces))


def test_spans_equal_those_of_regular_expressions(spark, monkeypatch):
    """With no least randomness, all strings apart from known formats are returned."""
    monkeypatch.setattr(secrets, "least_randomness", lambda words, ratios: -1e9)
    texts = {1: None, 2: "", 3: "none", 4: made_up(4, 20_000)} | {i: made_up(i, 40) for i in range(5, 60)}
    rows = [(i, text, "x") for i, text in texts.items()] + [(5, texts[5], "y")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, assign string")).collect()
    assert len(found) == len(rows)
    for row in found:
        text, known = texts[row.doc_id] or "", []
        for kind, pattern in PATTERNS.items():
            spans = [m.span() for m in re.finditer(pattern, text) if kind != "assign" or len(m[2]) >= 6]
            assert [(s.start, s.end) for s in row[kind]] == spans
            known += spans
        covered = bytearray(len(text))
        for start, end in known:
            covered[start:end] = b"\1" * (end - start)
        apart = [m.span() for m in re.finditer(STRING, text) if not any(covered[m.start() : m.end()])]
        assert [(s.start, s.end) for s in row["random"]] == apart


def test_an_empty_table_has_no_secrets(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_all_documents_and_words_are_learnt_from(spark, monkeypatch):
    """The threshold is set on every held-out word, also of documents without known secrets."""
    words = random_strings("abcdefghijklmnopqrstuvwxyz", 30_000, 9, 3)
    held = []
    monkeypatch.setattr(secrets, "least_randomness", lambda words, ratios: held.extend(words.collect()) or 1e9)
    find_secrets(spark.createDataFrame([(i, " ".join(words[i::100])) for i in range(100)], "doc_id long, text string"))
    aside = spark.createDataFrame([(w,) for w in set(words)], "value string").where("pmod(xxhash64(value), 10) = 0")
    assert sorted(w["value"] for w in held) == sorted(w["value"] for w in aside.collect())
    assert len(held) > 2500


def test_least_randomness_equals_a_search_over_all_strings(spark):
    """Made-up words, few enough to be joined in one row: no threshold errs less than the one chosen."""
    words = sorted({w for alphabet in ("aeiounst", "bcdfghjkxz") for w in random_strings(alphabet, 300, 7, 3)})
    ratios = [0.3 if {chr(a + 33), chr(b + 33)} & set("aeiou_") else 0.7 + a / 300 for a in range(94) for b in range(94)]
    score = lambda text: secrets.mean_ratio(text, ratios)
    ordinary = [score(text) for text in re.findall(".{16}", "_".join(words))]
    drawn = [[score(text) for text in random_strings(a, secrets.HELD_OUT, 16, 2)] for a in secrets.ALPHABETS.values()]

    def errors(least: float) -> float:
        return max(sum(s < least for s in scores) / len(scores) for scores in drawn) + sum(s >= least for s in ordinary) / len(ordinary)

    least = secrets.least_randomness(spark.createDataFrame([(w,) for w in words], "value string"), ratios)
    assert errors(least) <= min(errors(x / 100) for x in range(20, 110)) + 0.01
