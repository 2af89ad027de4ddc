"""Exact similarity join of documents on their word shingles, by PartEnum signatures.

A document's set holds the hashes of its distinct five-word shingles (with
fewer words, the whole sequence as one).  Two documents are linked when their
sets' Jaccard similarity reaches the threshold; the result gives each document
its component of links.  Equal sets form one class, and only classes are
compared, so copies are never expanded into pairs.

*Candidates.*  Similar sets have similar sizes and differ in at most ``k``
shingles.  Sizes fall into bands, and each band cuts the shingle domain into
partitions.  At most ``k`` partitions differ between two similar sets, so of
all one-partition subsets that hold a shingle, the first ``k + 1`` of both sets
in any common order include one that they share: those are a set's signatures.
The order puts shingles that are rare in the corpus first, so a passage that
many documents quote brings no documents together that have little else in
common.  A set whose shingles fill too few partitions also gives its first
``k + 1`` single shingles, which share one by the same argument.

*Verification.*  Classes that share a signature with the same smallest class
form a group, and large groups are cut into blocks that are compared two by
two in separate tasks.  A sketch (the parity of the shingles per hash value)
differs in no more bits than the sets differ in shingles, so it rules pairs out
without error.  Of the pairs left, a spanning forest is checked on the full
sets first; then all pairs across the components that came of it.  No link is
lost, and pairs within a component are not listed.

A null text, or one without words, has an empty set and is linked with nothing.
Repeated rows are copies of each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toponym.llm.tables import saved, sent_if_small, summed
from toponym.llm.words import Words, mix, powers, slices
from toponym.operators.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 80

# Shingles are counted in so many cells to tell common ones from rare ones.
_COUNT_CELLS = 1 << 20
# The smallest band has single shingles as partitions; each further band is four times as wide.
_FIRST_BAND = 64
# Classes of a group that one task compares with as many others.
BLOCK = 2048
# Words of two sketches (8 bytes each) that are compared at once.
COMPARED_WORDS = 1 << 19
# Close pairs that are collected before those that no spanning forest needs are dropped.
HELD_PAIRS = 1 << 20
# Ids of documents that are sent to all tasks at once, 8 bytes each; more are joined.
MAX_SENT_IDS = 2_000_000

_U = np.uint64


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted within it, and where each row's begin."""
    at, h = words.windows(size)
    row = words.row[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        # The sequence's hash: each word's, multiplied by a power that depends on its place.
        inside = np.flatnonzero(np.isin(words.row, short))
        place = inside - words.first[words.row[inside]]
        begins = np.append(0, np.cumsum(words.counts[short])[:-1])
        whole = np.add.reduceat(words.hashes[inside] * powers(size + 1)[1][place + 1], begins)
        row, h = np.append(row, short), np.append(h, mix(whole))
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    return h[new], np.searchsorted(row[new], np.arange(len(words.counts) + 1))


def _budget(n: int, percent: int) -> int:
    """Shingles by which a set of ``n`` may differ from a similar one."""
    return (n + n * 100 // percent) * (100 - percent) // (100 + percent)


def _bands(n: int, percent: int) -> set[int]:
    """Bands of the smaller set of any similar pair that a set of ``n`` is in."""
    return {max(0, (int(m) // _FIRST_BAND).bit_length() + 1) // 2 for m in (n, -(-n * percent // 100))}


def _signatures(shingles: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    n, out = len(shingles), []
    k = _budget(n, percent)
    if k == 0:
        return np.zeros(0, np.int64)
    singles = rarity[shingles % _U(_COUNT_CELLS)].astype(_U) << _U(58) | mix(shingles) >> _U(6)
    for band in _bands(n, percent):
        keys = singles
        if band:
            # One key per partition that holds a shingle: its rarest shingle's rank, then its content.
            partition = mix(shingles + _U(1)) % _U(_FIRST_BAND << 2 * band - 1)
            order = np.argsort(partition, kind="stable")
            starts = np.flatnonzero(np.diff(partition[order], prepend=_U(1 << 63)))
            content = mix(np.add.reduceat(mix(shingles[order] + _U(band)), starts))
            keys = np.minimum.reduceat(singles[order] >> _U(58), starts) << _U(58) | content >> _U(6)
            if len(keys) <= k:
                out.append(np.partition(singles, k)[: k + 1])
        out.append(np.partition(keys, k)[: k + 1] if len(keys) > k + 1 else keys)
    return np.unique(np.concatenate(out)).view(np.int64)


def _name(shingles: np.ndarray) -> int | None:
    """A hash of the whole set; None for the empty one."""
    return int(mix(mix(shingles).sum(keepdims=True) + _U(len(shingles))).view(np.int64)[0]) if len(shingles) else None


def _sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles per hash value, over at least as many values as there are shingles."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((mix(shingles + _U(7)) % _U(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def _rarity(documents: DataFrame) -> np.ndarray:
    """Per cell, how common its shingles are: 0 up to four times the mean, then a step per doubling."""

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for _, _, words in slices(batch[0], lower=True):
            total += np.bincount((shingle_sets(words)[0] % _U(_COUNT_CELLS)).astype(np.int64), minlength=_COUNT_CELLS)

    total = summed(documents.select("text"), _COUNT_CELLS, add)
    return np.clip(np.log2(np.maximum(total, 1) / max(8.0, 4 * total.mean())) + 1, 0, 31).astype(np.uint8)


def _mark(documents: DataFrame, rarity: np.ndarray, percent: int) -> DataFrame:
    """Per document: set size, class (a hash of the set), sketch and signatures."""
    sent = documents.sparkSession.sparkContext.broadcast(rarity)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, words in slices(batch[1], lower=True):
                sets, at = shingle_sets(words)
                rows = [sets[a:b] for a, b in pairwise(at)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch[0].slice(first, end - first),
                    "n": np.diff(at),
                    "set": [_name(x) for x in rows],
                    "sketch": [_sketch(x) if len(x) else None for x in rows],
                    "signatures": pa.array([_signatures(x, sent.value, percent) for x in rows], pa.list_(pa.int64())),
                })

    return documents.mapInArrow(mark, "doc_id long, n long, set long, sketch binary, signatures array<long>")


def _groups(marks: DataFrame) -> DataFrame:
    """Classes that share a signature, grouped by the smallest class that has it (``lead``)."""
    rows = marks.select("set", F.explode("signatures").alias("signature"))
    leads = rows.groupBy("signature").agg(F.min("set").alias("lead"), F.max("set").alias("last")).where("lead < last")
    return rows.join(leads.drop("last"), "signature").select("lead", "set").distinct()


def _large_groups(groups: DataFrame) -> DataFrame:
    """Groups of more than ``BLOCK`` classes, with the number of ``blocks`` to cut them into."""
    sizes = groups.groupBy("lead").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return sent_if_small(saved(sizes.where("blocks > 1"), "large"))


def _units(groups: DataFrame, large: DataFrame, classes: DataFrame) -> DataFrame:
    """The groups' classes with their columns, dealt to pairs of blocks (``i`` up to ``j``)."""
    rows = groups.join(large, "lead", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("lead", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "set")
    return rows.join(classes.select("set", "component", "n", "sketch"), "set")


def _close_pairs(unit: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of the unit's rows that their sketches don't rule out, with the bits that differ per shingle.

    Pairs of one component, and those that another unit compares, are left out.
    The pairs come in parts of bounded size, as a unit of much the same texts has millions.
    """
    n, part, block = (unit[c].to_numpy() for c in ("n", "component", "block"))
    sketches = unit["sketch"].to_pylist()
    bits = np.array([8 * len(x) for x in sketches])
    across = bool((unit["i"][0] != unit["j"][0]))
    for size in np.unique(bits):
        left = np.flatnonzero(bits == size)
        mine = np.frombuffer(b"".join(sketches[k] for k in left), _U).reshape(len(left), -1)
        for right in (left, np.flatnonzero(2 * bits == size)):
            if not len(right):
                continue
            theirs = np.frombuffer(b"".join(sketches[k] for k in right), _U).reshape(len(right), -1)
            own = mine if right is left else mine[:, : mine.shape[1] // 2] ^ mine[:, mine.shape[1] // 2 :]
            step = max(1, COMPARED_WORDS // theirs.size)
            for a in range(0, len(left), step):
                x = left[a : a + step, None]
                differ = np.bitwise_count(own[a : a + step, None, :] ^ theirs).sum(axis=-1, dtype=np.int64)
                sizes = n[x] + n[right]
                near = (differ * (100 + percent) <= sizes * (100 - percent)) & (part[x] != part[right])
                near &= (block[x] != block[right]) if across else True
                near &= (x < right) if right is left else True
                at = np.nonzero(near)
                yield left[a + at[0]], right[at[1]], differ[at] / sizes[at]


def _forest(x: np.ndarray, y: np.ndarray, weight: np.ndarray, n: int) -> list[int]:
    """Positions of the pairs that join the rows into trees, closest pairs first."""
    root, kept = list(range(n)), []

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for at in np.argsort(weight, kind="stable"):
        a, b = find(int(x[at])), find(int(y[at]))
        if a != b:
            root[a] = b
            kept.append(at)
            if len(kept) == n - 1:
                break
    return kept


def _spanning_pairs(parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], n: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of all pairs, closest first; only the forest so far and ``HELD_PAIRS`` or so are held."""
    held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def thinned() -> list[tuple[np.ndarray, ...]]:
        x, y, weight = (np.concatenate(c) for c in zip(*held, strict=True))
        kept = np.array(_forest(x, y, weight, n), np.int64)
        return [(x[kept], y[kept], weight[kept])]

    for part in parts:
        held.append(part)
        if sum(len(x) for x, *_ in held) > HELD_PAIRS:
            held = thinned()
    return thinned()[0][:2]


def _candidates(units: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Pairs of classes to check: a spanning forest of each unit's close pairs, or all of them."""
    keys = ["lead", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(unit: pa.Table) -> Iterator[pa.RecordBatch]:
            parts = _close_pairs(unit, percent)
            ids = unit["set"].to_numpy()
            for x, y, *_ in [_spanning_pairs(parts, len(unit))] if spanning else parts:
                yield pa.RecordBatch.from_pydict({"a": np.minimum(ids[x], ids[y]), "b": np.maximum(ids[x], ids[y])})

        rest = None  # the last unit may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            change = np.zeros(max(len(table) - 1, 0), bool)
            for c in keys:
                change |= np.diff(table[c].to_numpy()) != 0
            bounds = [0, *(np.flatnonzero(change) + 1)]
            for a, b in pairwise(bounds):
                if b - a > 1:
                    yield from pairs(table.slice(a, b - a))
            rest = table.slice(bounds[-1])
        if rest is not None and len(rest) > 1:
            yield from pairs(rest)

    dealt = units.repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _links(documents: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes whose full sets reach the threshold, as pairs of document ids."""
    ends = pairs.select(F.col("a").alias("set")).unionByName(pairs.select(F.col("b").alias("set"))).distinct()
    wanted = saved(classes.join(ends, "set").select("set", "first"), "wanted")
    ids = wanted.select(F.col("first").alias("doc_id")).distinct()
    texts = documents.join(F.broadcast(ids) if wanted.count() <= MAX_SENT_IDS else ids, "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, words in slices(batch[1], lower=True):
                sets, at = shingle_sets(words)
                shingles = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(sets.view(np.int64)))
                names = [_name(sets[a:b]) for a, b in pairwise(at)]
                yield pa.RecordBatch.from_pydict({"first": batch[0].slice(first, end - first), "set": pa.array(names, pa.int64()), "shingles": shingles})

    sets = texts.select("doc_id", "text").mapInArrow(read, "first long, set long, shingles array<long>")
    # An id that stands for several texts brings sets that were not asked for.
    sets = saved(wanted.join(sets, ["first", "set"]).dropDuplicates(["set"]), "sets")
    side = lambda c: sets.select(F.col("set").alias(c), F.col("first").alias(f"doc_{c}"), F.col("shingles").alias(f"in_{c}"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    similar = 100 * both >= percent * (F.size("in_a") + F.size("in_b") - both)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar).select("doc_a", "doc_b")


def jaccard_components(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Rows that share an id count as versions of one document and share its component.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    marks = saved(_mark(documents, _rarity(documents), percent), "marks")
    classes = saved(
        marks.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "classes"
    )
    groups = saved(_groups(marks), "groups")
    large = _large_groups(groups)
    alone = classes.withColumn("component", F.col("first"))
    pairs = saved(_candidates(_units(groups, large, alone), percent, spanning=True), "pairs")
    links = saved(_links(documents, classes, pairs, percent), "links")
    parts = connected_components(links, "doc_a", "doc_b").withColumnRenamed("node", "first")
    joined = saved(classes.join(parts, "first", "left").withColumn("component", F.coalesce("component", "first")), "joined")
    pairs = saved(_candidates(_units(groups, large, joined), percent, spanning=False), "pairs")
    if pairs.limit(1).count():
        links = links.unionByName(_links(documents, classes, pairs, percent))
        parts = connected_components(links, "doc_a", "doc_b").withColumnRenamed("node", "first")
        joined = classes.join(parts, "first", "left").withColumn("component", F.coalesce("component", "first"))
    return marks.join(joined.select("set", "component"), "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
