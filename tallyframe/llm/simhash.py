"""Near-duplicate documents by SimHash fingerprints a few bits apart.

The 64 bits are split into parts, bits that tend to agree together in one. If the thresholds of the
parts add up to ``distance - parts + 1``, two fingerprints within the distance are within the
threshold of at least one part. So parts may have unequal thresholds, and a part with threshold
-1 is not searched. Those with the lowest estimated cost are found by dynamic programming.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.llm.graph import connected_components
from tallyframe.llm.storage import stored
from tallyframe.llm.text import batches

BITS = 64
SEED = 42
#: Numbers of parts to choose from. Fewer parts need more probes and meet fewer strangers.
PARTS = (2, 3)
#: Comparisons of two fingerprints that take as long as sending one probe.
PROBE_COST = 20


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits of 64-bit values, lowest first, one row each."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """SimHash of a text's ``width``-word shingles, repeats included, A-Z read as a-z.

    A bit is 1 if it is in more than half of the shingles' hashes. A text with fewer words has one
    shingle, one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    shingles = zip(*(words[k:] for k in range(width))) if len(words) > width else [words] if words else []
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        ones += _bits(hashes[start : start + (1 << 14)]).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(width: int):
    def fingerprints(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records):
            found = [fingerprint(text, width) for text in record.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([record.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return fingerprints


def _together(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((BITS, BITS), np.int64)
    for record in batches(records, 1 << 16):
        ones = _bits(record.column(0).to_numpy()).astype(np.float32)
        total += (ones.T @ ones).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "n"])


def bits_together(fingerprints: DataFrame) -> np.ndarray:
    """How often each two bits are both 1, over all rows of a column of fingerprints."""
    cells = fingerprints.mapInArrow(_together, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    together = np.zeros(BITS * BITS)
    together[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return together.reshape(BITS, BITS)


def correlated_parts(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """The bits in groups of nearly equal size, each grown by the bit most correlated with it."""
    share = np.diag(together) / total
    spread = np.sqrt(share * (1 - share)) + 1e-9
    correlation = np.abs((together / total - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(correlation, 0)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        size = -(-len(left) // (parts - k))
        group = [left.pop(int(correlation[np.ix_(left, left)].sum(axis=1).argmax()))]
        while len(group) < size:
            group.append(left.pop(int(correlation[np.ix_(left, group)].sum(axis=1).argmax())))
        groups.append(sorted(group))
    return groups


def _mask(bits: Iterable[int]) -> int:
    """The bits set, as a signed 64-bit integer."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def within(share: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` of the bits with these shares of ones."""
    chance = np.zeros(most + 1)
    chance[0] = 1
    for differ in 2 * share * (1 - share):
        chance[1:] = chance[1:] * (1 - differ) + chance[:-1] * differ
        chance[0] *= 1 - differ
    return np.cumsum(chance)


def allocate(costs: list[list[float]], total: int) -> tuple[float, tuple[int, ...]]:
    """Cheapest thresholds that add up to ``total``; ``costs[i][t]`` is that of threshold t in part i.

    Threshold -1 leaves a part out and costs nothing.
    """
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for part in costs:
        following: dict[int, tuple[float, tuple[int, ...]]] = {}
        for done, (cost, chosen) in best.items():
            for threshold, more in enumerate([0.0, *part], start=-1):
                option = (cost + more, (*chosen, threshold))
                following[done + threshold] = min(option, following.get(done + threshold, option))
        best = following
    return best[total]


def search_plan(fingerprints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Parts to search with their thresholds, for distinct ``fingerprints`` within ``distance`` bits.

    Pairs that agree on a whole part are counted; those a few bits apart are estimated from these
    by how often each bit is set.
    """
    total = fingerprints.count()
    if total < 2:
        return []
    together = bits_together(fingerprints)
    groups = {parts: correlated_parts(together, total, parts) for parts in PARTS if parts <= distance + 1}
    listed = [group for parts in groups.values() for group in parts]
    keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(_mask(g)).cast("long")) for g in listed)))
    same = fingerprints.select(keys.alias("part", "key")).groupBy("part", "key").count()
    pairs = dict(same.groupBy("part").agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).collect())
    share, plans = np.diag(together) / total, []
    for parts in groups.values():
        costs = []
        for group in parts:
            near = within(share[group], distance)
            sent = np.cumsum([comb(len(group), t) for t in range(distance + 1)]) * float(total)
            met = max(pairs[listed.index(group)], near[0] * total**2 / 2)
            costs.append((PROBE_COST * sent + met * near / max(near[0], 1e-300)).tolist())
        cost, thresholds = allocate(costs, distance - len(parts) + 1)
        plans.append((cost, [(group, t) for group, t in zip(parts, thresholds) if t >= 0]))
    return min(plans)[1]


def close_pairs(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``fingerprints`` that differ in at most ``distance`` bits.

    A pair may come more than once, found through several parts.
    """
    probes, index = [], []
    for part, (group, threshold) in enumerate(search_plan(fingerprints, distance)):
        flips = [_mask(c) for size in range(threshold + 1) for c in combinations(group, size)]
        key = F.lit(_mask(group)).cast("long")
        index.append(F.struct(F.lit(part).alias("part"), F.col("fingerprint").bitwiseAND(key).alias("key")))
        probes += [F.struct(F.lit(part).alias("part"), F.col("fingerprint").bitwiseXOR(F.lit(f).cast("long")).bitwiseAND(key).alias("key")) for f in flips]
    if not index:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    left = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*probes)).alias("at"))
    right = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*index)).alias("at"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    met = left.select("a", "at.*").join(right.select("b", "at.*"), ["part", "key"])
    return met.where(near).select("a", "b")


def simhash_components(documents: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """Groups of documents that are linked by fingerprints at most ``distance`` bits apart.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are ignored. Words are runs
    without ASCII white space. Returns one row per row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself included. A null text is
    like an empty one: its fingerprint is 0, which links like any other. A null ``doc_id`` is
    never the smallest. Only distinct fingerprints are compared, so copies add no pairs.
    """
    text = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    described = stored(text.mapInArrow(_fingerprints(width), "doc_id long, fingerprint long"))
    classes = stored(described.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = connected_components(close_pairs(classes.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    linked = stored(linked.join(classes, "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    joined = linked.join(smallest, "component").select("fingerprint", "smallest")
    groups = classes.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return described.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
