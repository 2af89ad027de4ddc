"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Rows are compared by the integer inner product of their vectors, each component
times ``SCALE`` and rounded down.  An anchor's positives are its closest rows of
the same label.  For each of them, the negatives are the closest rows of other
labels whose score lies between two shares of the positive's score.  Ties go to
the smaller id.

The search is Fagin's threshold algorithm.  A block of rows has one list per
dimension, sorted by that component.  An anchor reads all lists at once, from the
end that the sign of its own component favours, and scores each row when it first
meets it.  No row further down can score above the anchor's product with the
values just reached.  Once this threshold is strictly below the k-th best score of
every window asked for, the rest of the block stays unread.  The result is exact.

Anchors and rows are dealt to tasks in blocks of bounded size by a hash of the
id, so a label or a vector that a third of all rows share needs no special care.
The work grows with the anchors times the rows.

Rows with a null id, a null label, a null or empty vector, or a component that is
null, not finite or ``LARGEST`` or more after scaling take no part.  Of several
rows with one id, the one with the smallest label and vector counts.  Only vectors
of equal length are compared, up to 4,096 components.  An anchor without positives
or negatives gives no row.  Other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toponym.llm.tables import saved
from toponym.session import shuffle_partitions

SCALE = 256
LARGEST = 1 << 25
POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these percentages of the positive's.
LOW_PERCENT = 30
HIGH_PERCENT = 90

# Rows and anchors that meet in one task, at most about.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4_096
# Depth of the first look into the sorted lists; each further look goes twice as deep.
_FIRST_DEPTH = 64
_FARTHEST = (1 << 63) - 1


def _whole_numbers(rows: DataFrame, is_anchor: Column, row_id: str, vector: str, label: str) -> DataFrame:
    """One row per id that takes part: ``id``, ``label``, ``vector`` of whole numbers, ``is_anchor``."""
    scaled = F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")))
    valid = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(SCALE * x.cast("double")) < LARGEST))
    row = F.struct(F.col(label).alias("label"), F.when(valid, scaled).cast("array<int>").alias("vector"), is_anchor.alias("is_anchor"))
    found = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & valid)
    return found.groupBy(F.col(row_id).alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def _within(scores: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, int]:
    """Places of the ``k`` best scores from ``low`` to ``high``, ties included, and the score that others must reach."""
    at = np.flatnonzero((scores >= low) & (scores <= high))
    if len(at) < k:
        return at, low
    least = int(np.partition(scores[at], -k)[-k])
    return at[scores[at] >= least], least


class _SortedLists:
    """The rows of a block with one list per dimension, sorted by that component."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.order = np.argsort(vectors.T, axis=1)
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window the places and scores of its best ``k`` eligible rows, ties to the first place."""
        n, rising = len(self.vectors), anchor < 0
        met, scores = np.zeros(n, bool), np.zeros(n, self.vectors.dtype)
        depth, least = 0, [0] * len(windows)
        while True:
            upto = min(n, max(_FIRST_DEPTH, 2 * depth))
            new = np.zeros(n, bool)
            new[self.order[rising, depth:upto]] = True
            new[self.order[~rising, n - upto : n - depth]] = True
            fresh = np.flatnonzero(new & ~met)
            scores[fresh] = self.vectors[fresh] @ anchor
            met |= new
            depth = upto
            seen = np.flatnonzero(met & eligible)
            found = [_within(scores[seen], low, high, k) for low, high in windows]
            least = [score for _, score in found]
            threshold = np.where(rising, self.values[:, depth - 1], self.values[:, n - depth]) @ anchor
            if threshold < min(least) or met.all():
                break
        out = []
        for at, _ in found:
            at = seen[at]
            at = at[np.argsort(-scores[at], kind="stable")[:k]]
            out.append((at, scores[at]))
        return out


def _codes(asking: pa.Table, given: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of both tables as numbers, equal where the values are."""
    codes = pa.concat_arrays([t[name].combine_chunks() for t in (asking, given)]).dictionary_encode().indices.to_numpy()
    return codes[: asking.num_rows], codes[asking.num_rows :]


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype(np.int64)


def _search(asking: pa.Table, given: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The best ``k`` rows of ``given`` for each window of each anchor in ``asking``."""
    given = given.sort_by("id")
    wanted, vectors = _matrix(asking), _matrix(given)
    if int(np.abs(wanted).max()) * int(np.abs(vectors).max()) * vectors.shape[1] < 1 << 53:
        wanted, vectors = wanted.astype(float), vectors.astype(float)  # exact below this bound, and faster
    (anchor_ids, row_ids), (anchor_labels, row_labels) = _codes(asking, given, "id"), _codes(asking, given, "label")
    windows = asking["windows"].to_pylist()
    # Rows of the anchor's own label have lists of their own.
    shares = [(anchor_labels == x, row_labels == x) for x in np.unique(anchor_labels)] if same_label else [(anchor_labels >= 0, row_labels >= 0)]
    out: list[tuple[int, int, int, int]] = []
    for anchors, rows in shares:
        rows = np.flatnonzero(rows)
        if not len(rows):
            continue
        lists = _SortedLists(vectors[rows])
        for a in np.flatnonzero(anchors):
            eligible = ((row_labels[rows] == anchor_labels[a]) == same_label) & (row_ids[rows] != anchor_ids[a])
            best = lists.best(wanted[a], eligible, [(w["low"], w["high"]) for w in windows[a]], k)
            out += [(a, w, rows[at], int(score)) for w, found in enumerate(best) for at, score in zip(*found, strict=True)]
    a, w, at, score = np.array(out, np.int64).reshape(-1, 4).T
    about = [windows[i][j] for i, j in zip(a, w, strict=True)]
    ids = given["id"].combine_chunks()
    return pa.table({
        "anchor_id": asking["id"].combine_chunks().take(pa.array(a)),
        "positive_id": pa.array([x["positive_id"] for x in about], ids.type),
        "positive_score": pa.array([x["positive_score"] for x in about], pa.int64()),
        "id": ids.take(pa.array(at)),
        "score": pa.array(score),
    })


def _closest(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Per anchor and window its best ``k`` rows of the same label, or of all others, with their ``rank``.

    ``anchors`` carry ``windows``: an array of ``positive_id``, ``positive_score``,
    ``low`` and ``high``.
    """
    n_anchors, n_rows, tasks = anchors.count(), rows.count(), shuffle_partitions(anchors.sparkSession)
    row_blocks = max(1, -(-n_rows // BLOCK_ROWS))
    # Smaller blocks of anchors where there would be fewer blocks than tasks.
    anchor_blocks = max(1, -(-n_anchors // BLOCK_ANCHORS), min(n_anchors, -(-tasks // row_blocks)))

    def dealt(df: DataFrame, anchor_block: Column, row_block: Column, *columns: str) -> DataFrame:
        # Aliases, as both sides of the cogroup come from one table.
        df = df.select(*[F.col(c).alias(c) for c in ("id", "label", "vector", *columns)], F.size("vector").alias("size"))
        df = df.withColumn("anchor_block", anchor_block).withColumn("row_block", row_block)
        return df.repartition(min(4 * tasks, 2 * anchor_blocks * row_blocks), "size", "anchor_block", "row_block")

    def one(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asking = dealt(anchors, one(anchor_blocks), each(row_blocks), "windows").groupBy("size", "anchor_block", "row_block")
    given = dealt(rows, each(anchor_blocks), one(row_blocks)).groupBy("size", "anchor_block", "row_block")
    kind = anchors.schema["id"].dataType.simpleString()
    schema = f"anchor_id {kind}, positive_id {kind}, positive_score long, id {kind}, score long"

    def search(asking: pa.Table, given: pa.Table) -> pa.Table:
        if asking.num_rows and given.num_rows:
            return _search(asking, given, same_label, k)
        ids = pa.array([], asking.schema.field("id").type if asking.num_columns else pa.int64())
        none = pa.array([], pa.int64())
        return pa.table({"anchor_id": ids, "positive_id": ids, "positive_score": none, "id": ids, "score": none})

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return asking.cogroup(given).applyInArrow(search, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, row_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per anchor and positive its negatives, best first: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``is_anchor`` says which rows to find negatives for.
    """
    items = saved(_whole_numbers(rows, is_anchor, row_id, vector, label), "vectors")
    anchors, id_type = items.where("is_anchor"), items.schema["id"].dataType
    everything = F.struct(F.lit(None).cast(id_type).alias("positive_id"), F.lit(0).cast("long").alias("positive_score"), F.lit(-_FARTHEST).alias("low"), F.lit(_FARTHEST).alias("high"))
    positives = _closest(anchors.withColumn("windows", F.array(everything)), items, True, POSITIVES)
    # The least and the largest whole number between both shares of the positive's score.
    low, high = F.expr(f"-floor(-{LOW_PERCENT} * score / 100BD)").cast("long"), F.expr(f"floor({HIGH_PERCENT} * score / 100BD)").cast("long")
    window = F.struct(F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), low.alias("low"), high.alias("high"))
    windows = saved(positives.select("anchor_id", window.alias("window")).where("window.low <= window.high").groupBy("anchor_id").agg(F.collect_list("window").alias("windows")), "windows")
    asking = anchors.join(windows, anchors["id"] == windows["anchor_id"]).drop("anchor_id")
    return _closest(asking, items, False, NEGATIVES).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
