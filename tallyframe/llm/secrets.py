"""Secrets in texts: known formats, and strings that look random to character models."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from math import log
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored

#: Assignments to a secret's name, access keys, and long hexadecimal strings.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SHORTEST_VALUE = 6
#: Strings that the character models judge.
STRING = r"[A-Za-z0-9+/_=-]{16,}"
ORDINARY = r"[A-Za-z_-]{6,}"
#: Alphabets that random strings are made of.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper-case hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper-case base36": digits + ascii_uppercase,
    "letters": ascii_lowercase + ascii_uppercase,
    "base62": digits + ascii_lowercase + ascii_uppercase,
    "base64": digits + ascii_lowercase + ascii_uppercase + "+/",
    "base64url": digits + ascii_lowercase + ascii_uppercase + "-_",
}
#: Random strings of each alphabet to learn from, and strings of each kind to set the threshold on.
LEARNT, HELD_OUT = 1000, 2000
#: One ordinary word in so many is held out.
HELD_SHARE = 10
#: Held-out words joined in one row, and thresholds tried.
JOINED, STEPS = 1000, 1000
#: Share of a pair's probability that is spread evenly over all characters.
EVEN = 0.1
FIRST, CHARACTERS = 33, 94


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it.

    Every step doubles how far back a value looks, so no array is copied once for each element.
    """

    def scan(values: Column) -> Column:
        reach = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda far: far < F.size(values))
        look = lambda done, far: F.transform(done, lambda x, i: F.when(i >= far, combine(x, F.get(done, i - far))).otherwise(x))
        return F.aggregate(reach, values, look)

    return _bound(values, scan)


def _spans(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from the left, as (start, end, value) in characters."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value"))
    length = lambda value: F.coalesce(F.length(value), F.lit(0))

    def placed(pairs: Column) -> Column:
        ends = _running(F.transform(pairs, lambda p: F.length(p["gap"]) + length(p["value"])), lambda x, y: x + y)
        return F.zip_with(
            pairs, ends, lambda p, end: F.struct((end - length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"))
        )

    spans = F.filter(_bound(pairs, placed), lambda s: s["value"].isNotNull())
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _apart(spans: Column, known: Column) -> Column:
    """``spans`` that overlap none of ``known``, by start.

    With all of them in order of start, a span is apart if the known ones up to it have ended and
    the next known one starts no earlier than its end.
    """
    tagged = lambda spans, place: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), s["value"].alias("value")))

    def compared(both: Column) -> Column:
        ended = _running(F.transform(both, lambda s: F.when(s["place"] == 0, s["end"]).otherwise(0)), F.greatest)
        starts = F.transform(F.reverse(both), lambda s: F.when(s["place"] == 0, s["start"]).otherwise(2**31 - 1))
        rows = F.arrays_zip(both.alias("span"), ended.alias("ended"), F.reverse(_running(starts, F.least)).alias("next"))
        apart = lambda r: (r["span"]["place"] == 1) & (r["ended"] <= r["span"]["start"]) & (r["next"] >= r["span"]["end"])
        return F.transform(F.filter(rows, apart), lambda r: F.struct(*(r["span"][c].alias(c) for c in ("start", "end", "value"))))

    return _bound(F.array_sort(F.concat(tagged(known, 0), tagged(spans, 1))), compared)


def known_formats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the spans of each known format: ``assign``, ``access``, ``hex``."""
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assign = F.transform(_spans(F.col("text"), ASSIGN), lambda s: s.withField("value", F.regexp_extract(s["value"], ASSIGN, 2)))
    return text.select(
        "doc_id", "text", F.filter(assign, lambda s: F.length(s["value"]) >= SHORTEST_VALUE).alias("assign"),
        _spans(F.col("text"), ACCESS).alias("access"), _spans(F.col("text"), HEX).alias("hex"),
    )


def samples_from_known(found: DataFrame) -> DataFrame:
    """Labelled strings of all documents: values in a known format are random, other long words are not."""
    values = F.flatten(F.array("assign.value", "access.value", "hex.value"))
    words = F.array_except(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0)), values)
    labelled = lambda strings, random: F.transform(strings, lambda v: F.struct(v.alias("value"), F.lit(random).alias("random")))
    return found.select(F.inline(F.concat(labelled(values, True), labelled(words, False))))


def random_strings(alphabet: str, number: int, length: int, seed: int) -> list[str]:
    """Random strings over an alphabet, the same for the same ``seed``."""
    draw = Random(seed)
    return ["".join(draw.choices(alphabet, k=length)) for _ in range(number)]


def pair_ratios(samples: DataFrame) -> list[float]:
    """For each pair of printable ASCII characters, the log-likelihood ratio of the second.

    Two first-order Markov models are counted over all ``samples`` (``value``, ``random`` and how
    often they occur, ``n``), one of random strings and one of ordinary ones. A pair that neither
    has seen has a ratio near 0.
    The random model also learns from strings over each of ``ALPHABETS``; all samples together
    weigh no more in it than one alphabet.
    """
    code = lambda i: F.ascii(F.substring("value", i, F.lit(1))) - FIRST
    places = samples.where(F.length("value") > 1).select("random", "value", "n", F.explode(F.expr("sequence(1, length(value) - 1)")).alias("i"))
    pairs = places.select("random", "n", code(F.col("i")).alias("a"), code(F.col("i") + 1).alias("b"))
    inside = F.col("a").between(0, CHARACTERS - 1) & F.col("b").between(0, CHARACTERS - 1)
    counts = {(r["random"], r["a"], r["b"]): r["n"] for r in pairs.where(inside).groupBy("random", "a", "b").agg(F.sum("n").alias("n")).collect()}
    drawn = Counter(
        (True, ord(a) - FIRST, ord(b) - FIRST)
        for alphabet in ALPHABETS.values() for text in random_strings(alphabet, LEARNT, 64, 1) for a, b in zip(text, text[1:])
    )
    weight = min(1.0, LEARNT * 63 / max(1, sum(count for (random, _, _), count in counts.items() if random)))
    counts = {pair: count * weight if pair[0] else count for pair, count in counts.items()}
    counts |= {pair: counts.get(pair, 0) + count for pair, count in drawn.items()}
    totals: dict[tuple[bool, int], float] = {}
    for (random, a, _), count in counts.items():
        totals[random, a] = totals.get((random, a), 0) + count

    def chance(random: bool, a: int, b: int) -> float:
        total = totals.get((random, a), 0)
        return EVEN / CHARACTERS + (1 - EVEN) * (counts.get((random, a, b), 0) / total if total else 1 / CHARACTERS)

    return [log(chance(True, a, b) / chance(False, a, b)) for a in range(CHARACTERS) for b in range(CHARACTERS)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's characters."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1))) - FIRST
    ratio = lambda i: F.coalesce(F.get(table, code(i) * CHARACTERS + code(i + 1)), F.lit(0.0))
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda s, i: s + ratio(i)) / (F.length(value) - 1)


def mean_ratio(text: str, ratios: list[float]) -> float:
    """``randomness`` of a single printable ASCII string."""
    return sum(ratios[(ord(a) - FIRST) * CHARACTERS + ord(b) - FIRST] for a, b in zip(text, text[1:])) / (len(text) - 1)


def least_randomness(words: DataFrame, ratios: list[float]) -> float:
    """The ``randomness`` from which a string counts as random.

    It is set on the shortest strings judged, those of 16 characters, which vary most: random ones
    of each alphabet, and all ordinary ``words`` (``value``), joined and cut to that length. The
    misses of the worst alphabet and the ordinary strings taken for random are the fewest there.
    """
    random = [np.sort([mean_ratio(t, ratios) for t in random_strings(alphabet, HELD_OUT, 16, 2)]) for alphabet in ALPHABETS.values()]
    low, high = float(min(scores[0] for scores in random)), float(max(scores[-1] for scores in random))
    steps = np.linspace(low, high, STEPS)
    missed = np.max([np.searchsorted(scores, steps) / len(scores) for scores in random], axis=0)
    group = F.pmod(F.xxhash64("value", F.lit("group")), F.lit(words.count() // JOINED + 1))
    joined = words.groupBy(group).agg(F.array_join(F.sort_array(F.collect_list("value")), "_").alias("joined"))
    strings = joined.select(F.explode(F.regexp_extract_all("joined", F.lit(".{16}"), F.lit(0))).alias("value"))
    reached = F.floor((randomness(F.col("value"), ratios) - low) / (high - low) * (STEPS - 1)) + 1
    ordinary = np.zeros(STEPS + 1)
    for row in strings.groupBy(F.greatest(F.lit(0), F.least(F.lit(STEPS), reached)).cast("int").alias("reached")).count().collect():
        ordinary[row["reached"]] = row["count"]
    wrong = 1 - np.cumsum(ordinary)[:-1] / max(1, ordinary.sum())
    best = np.flatnonzero(missed + wrong == np.min(missed + wrong))
    return float(steps[best[len(best) // 2]])


def find_secrets(documents: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Spans of secrets in every whole text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored and a null text counts as
    empty. ``samples`` (``value``, ``random``) train the character models and set the threshold
    between them; by default they are all values in known formats and all other long words of the
    documents. Returns one row per row, repeated ones too, and none for an empty table:
    ``doc_id`` and the spans (``start``, ``end``, ``value``) in characters, end exclusive, of
    ``assign``, ``access``, ``hex`` and ``random``, the last ones apart from all others.
    """
    found = known_formats(documents)
    samples = samples_from_known(found) if samples is None else samples
    samples = stored(samples.groupBy("value", "random").agg(F.count("*").alias("n")))
    aside = ~F.col("random") & (F.length("value") > 1) & (F.pmod(F.xxhash64("value"), F.lit(HELD_SHARE)) == 0)
    ratios = pair_ratios(samples.where(~aside))
    least = least_randomness(samples.where(aside & F.col("value").rlike("^[!-~]+$")).select("value"), ratios)
    known = F.concat("assign", "access", "hex")
    strings = F.filter(_spans(F.col("text"), STRING), lambda s: randomness(s["value"], ratios) >= least)
    return found.select("doc_id", "assign", "access", "hex", _apart(strings, known).alias("random"))
