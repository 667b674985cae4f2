"""Near-duplicate documents: an exact Jaccard join over word shingles.

1. Documents with equal shingle sets form one class; only classes go on.
2. A class is cut into parts by token hash, in as many parts that two linked sets must agree
   on one of them entirely. Classes that share such a part meet in one cluster.
3. Passages in common also tie unlike documents, so clusters are split: a small bitmap of each set
   bounds from below by how much two sets differ, and only sets that may link stay together.
4. In each cluster left, an inverted index is searched for every set's partners: the lists of its
   rarest shingles are merged into candidates, the long lists are only probed for these, and
   those with the required overlap are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.graph import connected_components
from tallyframe.llm.storage import stored
from tallyframe.llm.text import batches, shingle_set

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Shingles of one block; a larger cluster is searched in pieces, and these in pairs of blocks. One
#: task holds two blocks at most, about 60 bytes for each shingle.
BLOCK_SHINGLES = 1_000_000
#: The same for bitmaps, which take up to two bits for each shingle; each counts ``BITMAP_COST`` more.
BITMAP_SHINGLES, BITMAP_COST = 8_000_000, 200
#: Rows of the table that tells which texts may be searched, each with 64 bits. It is broadcast.
FILTER_ROWS = 1 << 20
#: Parts with so few shingles agree by chance; spare parts make up for leaving them out.
SMALL_PART = 2


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _ODD
    return x ^ (x >> np.uint64(29))


def _parts(shingles: np.ndarray, percent: int, band: int, small: int) -> np.ndarray:
    """Signatures of a set's parts for pairs whose smaller set lies in size band ``band``.

    Sets of sizes a and b that link differ in at most (a + b)(1 - t)/(1 + t) shingles, so with
    one part more than that, one part is equal in both. ``spare`` further parts allow as many
    small parts to be left out.
    """
    t = percent / 100
    top = math.floor(t ** -(band + 1) + 1e-9)
    differing = math.floor((1 - t) / (1 + t) * (top + top / t) + 1e-9)
    spare = (differing + 1) // 10
    count = differing + 1 + spare
    # The high bits name the part, so that sorting puts each part's shingles together.
    mixed = np.sort(_mix(shingles ^ np.uint64(band + 7)))
    bounds = np.searchsorted((mixed >> np.uint64(32)) * np.uint64(count) >> np.uint64(32), np.arange(count + 1, dtype=np.uint64))
    sizes = np.diff(bounds)
    used = np.flatnonzero(sizes)
    signature = np.full(count, band + 2, np.uint64)
    signature[used] += np.add.reduceat(_mix(mixed), bounds[used])
    signature = _mix(signature ^ _mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(band + 2)))
    large = sizes > small
    return signature[large] if count - large.sum() <= spare else signature


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """All part signatures of a shingle set; two linked sets of any sizes share one."""
    if not len(shingles) or percent == 100:
        return np.empty(0, np.uint64)
    t = percent / 100
    band = math.floor(math.log(len(shingles)) / -math.log(t) + 1e-9)
    small = SMALL_PART if t >= 0.9 else 0
    return np.concatenate([_parts(shingles, percent, b, small) for b in (band, band - 1)])


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """One bit per hash bucket: whether it holds an odd number of shingles.

    There are 64 buckets or more, a power of two not below the number of shingles. The bitmap of
    half as many buckets is the exclusive or of the two halves. Bitmaps of two sets differ in no more
    bits than the sets do in shingles.
    """
    buckets = 1 << max(6, (len(shingles) - 1).bit_length())
    held = np.bincount((_mix(shingles) >> np.uint64(20)).astype(np.int64) & (buckets - 1), minlength=buckets)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little").tobytes()


def _describe(width: int, percent: int):
    def describe(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records, 2000):
            sizes, low, high, parts, bitmaps = [], [], [], [], []
            for text in record.column(1).to_pylist():
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                low.append(int(np.sum(_mix(shingles)).view(np.int64)))
                high.append(int(np.sum(_mix(shingles ^ _ODD)).view(np.int64)))
                parts.append(signatures(shingles, percent).view(np.int64))
                bitmaps.append(parity_bitmap(shingles))
            lengths = np.cumsum([0, *map(len, parts)])
            yield pa.RecordBatch.from_arrays(
                [
                    record.column(0), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(parts))), pa.array(bitmaps, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "low", "high", "parts", "bitmap"],
            )

    return describe


def _postings(records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per signature and batch, so that no signature is frequent.

    Further documents with the same signature are tied to the one before by a signature that
    only the two have.
    """
    for record in batches(records, 10_000):
        lists = record.column(1)
        node = np.repeat(record.column(0).to_numpy(), np.diff(lists.offsets.to_numpy()))
        key = lists.flatten().to_numpy()
        order = np.lexsort((node, key))
        key, node = key[order], node[order]
        again = np.flatnonzero(key[1:] == key[:-1]) + 1
        tied = np.unique(np.stack([node[again - 1], node[again]]), axis=1)
        own = _mix(_mix(tied[0].view(np.uint64)) + tied[1].view(np.uint64)).view(np.int64)
        first = np.ones(len(key), bool)
        first[again] = False
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([key[first], own, own])), pa.array(np.concatenate([node[first], tied[0], tied[1]]))],
            names=["part", "node"],
        )


class _Groups:
    """Groups of numbers that merge; ``label`` holds the group of each."""

    def __init__(self, total: int):
        self.label = np.arange(total)
        self._members = [[i] for i in range(total)]

    def merge(self, i: int, j: int) -> None:
        a, b = self.label[i], self.label[j]
        if a != b:
            a, b = (a, b) if len(self._members[a]) >= len(self._members[b]) else (b, a)
            self.label[self._members[b]] = a
            self._members[a] += self._members[b]
            self._members[b] = []


def resembling_sets(sizes: np.ndarray, bitmaps: list[bytes], blocks: np.ndarray, percent: int) -> np.ndarray:
    """Label of each set such that sets whose bitmaps allow a link, directly or through others, share a label.

    Where there are two blocks, only sets of different blocks are compared.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, side = sizes[order], blocks[order]
    across = len(np.unique(side)) > 1
    groups = _Groups(len(order))
    words = np.array([len(bitmaps[i]) // 8 for i in order])
    before, start, folded = None, 0, 0
    for width in np.unique(words).tolist():
        first, last = np.searchsorted(words, [width, width + 1]).tolist()
        own = np.frombuffer(b"".join(bitmaps[i] for i in order[first:last]), np.uint64).reshape(-1, width)
        for i in range(first, last):
            n, bits = int(sizes[i]), own[i - first]
            least = int(np.searchsorted(sizes, -(-percent * n // 100)))
            ranges = [(max(least, first), i, own, first, bits)]
            if before is not None and folded * 2 == width and least < first:
                ranges.append((max(least, start), first, before, start, bits[:folded] ^ bits[folded:]))
            for low, high, table, offset, mine in ranges:
                differing = np.bitwise_count(table[low - offset : high - offset] ^ mine).sum(axis=1, dtype=np.int64)
                near = (differing * (100 + percent) <= (100 - percent) * (sizes[low:high] + n)) & (groups.label[low:high] != groups.label[i])
                if across:
                    near &= side[low:high] != side[i]
                for j in (np.flatnonzero(near) + low).tolist():
                    groups.merge(i, j)
        before, start, folded = own, first, width
    out = np.empty(len(order), np.int64)
    out[order] = order[groups.label]
    return out


def linked_sets(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> np.ndarray:
    """Label of each set such that linked sets, directly or through others, share a label.

    Where there are two blocks, only sets of different blocks are compared. Sets are searched
    by rising size among those before them. A partner has at least ``least`` of a set's
    shingles in common, so it occurs in one of its ``n - least + 1`` shortest lists; these are
    merged, and the remaining long lists are probed by binary search.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    side = blocks[order]
    across = len(np.unique(side)) > 1
    _, token, frequency = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rank = np.empty(len(frequency), np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    token, total = rank[token], len(sets)
    lists = np.sort(token * total + np.repeat(np.arange(total), sizes))
    starts = np.searchsorted(lists, np.arange(len(frequency) + 1) * total)
    groups = _Groups(total)
    end = 0
    for i, n in enumerate(sizes.tolist()):
        own, end = np.sort(token[end : end + n]), end + n
        least = -(-percent * n // 100)
        short, long = own[: n - least + 1], own[n - least + 1 :]
        shared = short[starts[short + 1] - starts[short] > 1]
        if not len(shared):
            continue
        found, count = np.unique(np.concatenate([lists[starts[t] : starts[t + 1]] for t in shared]) % total, return_counts=True)
        near = (found < i) & (sizes[found] * 100 >= percent * n) & (groups.label[found] != groups.label[i])
        if across:
            near &= side[found] != side[i]
        found, count = found[near], count[near]
        step = max(1, 2_000_000 // max(1, len(long)))
        for k in range(0, len(found), step):
            some = found[k : k + step]
            probe = (long[:, None] * total + some).ravel()
            at = np.minimum(np.searchsorted(lists, probe), len(lists) - 1)
            overlap = count[k : k + step] + (lists[at] == probe).reshape(len(long), len(some)).sum(axis=0)
            for j in some[100 * overlap >= percent * (n + sizes[some] - overlap)].tolist():
                groups.merge(i, j)
    out = np.empty(total, np.int64)
    out[order] = order[groups.label]
    return out


def _ties(table: pa.Table, label: np.ndarray) -> pa.Table:
    nodes, other = table.column("node").to_numpy(), label != np.arange(len(label))
    return pa.table({"a": nodes[other], "b": nodes[label[other]]})


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        sizes, blocks = table.column("n_shingles").to_numpy(), table.column("block").to_numpy()
        return _ties(table, resembling_sets(sizes, table.column("bitmap").to_pylist(), blocks, percent))

    return compare


def _search(width: int, percent: int):
    def search(table: pa.Table) -> pa.Table:
        sets = [shingle_set(text.as_py(), width) for text in table.column("text")]
        return _ties(table, linked_sets(sets, table.column("block").to_numpy(), percent))

    return search


def _placed(sizes: DataFrame, clusters: DataFrame, percent: int, cost: Column, most: int) -> DataFrame:
    """Where each ``node`` is compared: one row per ``component``, ``piece`` and pair of blocks ``low``, ``high``.

    A cluster that costs more than ``most`` is first cut by size: linked sets lie in one size band
    or in two next to each other. Pieces still above it are cut into blocks.
    """
    sizes = sizes.join(clusters, "node").withColumn("cost", cost)
    total = sizes.groupBy("component").agg(F.sum("cost").alias("total"))
    band = F.floor(F.log("n_shingles") / -math.log(percent / 100) + 1e-9) if percent < 100 else F.col("n_shingles")
    pieces = F.when(F.col("total") > most, F.array(band, band - 1)).otherwise(F.array(F.lit(-2).cast("long")))
    cut = stored(sizes.join(total, "component").withColumn("piece", F.explode(pieces)))
    blocks = cut.groupBy("component", "piece").agg(F.ceil(F.sum("cost") / most).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return cut.join(blocks, ["component", "piece"]).withColumn("block", block).withColumn("other", other).select(
        "node", "component", "piece", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )


def _perhaps_among(text: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows of ``text`` whose ``doc_id`` may be a ``node``, so that few others are sent over the network.

    The nodes set bits by their hash in a table of at most ``FILTER_ROWS`` rows. None of them is
    missed; with far more nodes than bits, other rows pass too.
    """

    def place(key: str) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64(key), F.lit(FILTER_ROWS)), F.expr(f"shiftleft(1L, int(pmod(shiftright(xxhash64({key}), 32), 64)))")

    row, bit = place("node")
    marked = nodes.groupBy(row.alias("row")).agg(F.bit_or(bit).alias("bits"))
    row, bit = place("doc_id")
    return text.join(F.broadcast(marked), row == marked["row"]).where(F.col("bits").bitwiseAND(bit) != 0).select(*text.columns)


def near_duplicate_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar shingle sets.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are ignored. Words are runs
    without ASCII white space, A-Z read as a-z. A document's set holds its distinct
    ``width``-word shingles, or its whole word sequence if that is shorter. Two documents link
    when their intersection is at least ``percent`` (50 to 100) of their union.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links, for every row. A null text, and one without words, has an empty set and stays alone.
    A row without ``doc_id`` is returned with a null ``component_id`` and links with nothing.
    Rows that repeat a ``doc_id`` are one document, whose set is that of each of its texts.
    """
    text = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    described = stored(text.mapInArrow(_describe(width, percent), "doc_id long, n_shingles long, low long, high long, parts array<long>, bitmap binary"))
    sets = ["n_shingles", "low", "high"]
    known = described.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy(*sets).agg(F.min("doc_id").alias("node"))
    members = stored(known.select("doc_id", *sets).join(classes, sets).select("doc_id", "n_shingles", "node"))
    postings = known.select("doc_id", "parts").mapInArrow(_postings, "part long, node long")
    before = F.lag("node").over(Window.partitionBy("part").orderBy("node"))
    ties = postings.withColumn("before", before).where("before is not null").select("before", "node").distinct()
    for end, name in (("before", "a"), ("node", "b")):
        ties = ties.join(members.select(F.col("doc_id").alias(end), F.col("node").alias(name)), end)
    clusters = connected_components(ties.select("a", "b"))

    sizes = members.where("doc_id = node").select("node", "n_shingles").distinct()
    groups = ["component", "piece", "low", "high"]
    placed = _placed(sizes, clusters, percent, F.col("n_shingles") + BITMAP_COST, BITMAP_SHINGLES)
    bitmaps = known.select("doc_id", "n_shingles", "bitmap").join(placed, F.col("doc_id") == placed["node"])
    clusters = connected_components(bitmaps.groupBy(*groups).applyInArrow(_compare(percent), "a long, b long"))
    placed = _placed(sizes, clusters, percent, F.col("n_shingles"), BLOCK_SHINGLES)
    searched = _perhaps_among(text, placed).join(placed, F.col("doc_id") == placed["node"])
    links = searched.groupBy(*groups).applyInArrow(_search(width, percent), "a long, b long")
    found = connected_components(links)
    return (
        described.select("doc_id", "n_shingles")
        .join(members.groupBy("doc_id").agg(F.min("node").alias("node")), "doc_id", "left")
        .join(found, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group, that with the smallest ``doc_id``.

    Rows without ``doc_id`` all stay.
    """
    groups = near_duplicate_components(documents, width, percent)
    others = stored(groups.where("doc_id != component_id").select("doc_id").distinct())
    return documents.join(others, documents["doc_id"] == others["doc_id"], "left_anti")
