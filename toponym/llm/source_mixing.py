"""Mix sources to target weights, each document taken a whole number of times.

A source's share of the mix says how often its documents are taken on average,
for instance 1.3 times: once for certain, and once more with probability 0.3.
Pivotal rounding turns these probabilities into decisions.  Two documents at a
time pass words between them, by chance in either direction, until one is
taken or left; the other carries the remainder to the next document.  So every
document keeps its probability, and the words of a source are preserved but
for the last remainder, which is rounded to the nearer side.

The pairing runs as a tree: documents are rounded in small groups, the
remainders of 64 groups form a group of the next level, and so on up to one
remainder per source.  No task sees more than one group, however large a source
is, and hashes take the place of random numbers, so a rerun decides alike.

Documents without words are taken with size 0.  A null source is a source of
its own.  Repeated rows are separate documents.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toponym.llm.tables import saved

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
# Documents, or remainders of the level below, that are rounded together.
GROUP = 64

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: its words, its documents, and the words that the mix should take from it.

    Sources in code-point order, null last, get the weights in turn and share
    the words of all.  No target exceeds ``max_copies`` times its source; the
    excess goes to the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    listed = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1))
    listed = listed.withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
    # From the source that fills up first: is its limit below what the sources from it on would get?
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    onward, everything = order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    before = F.sum("most").over(order) - F.col("most")
    total = F.sum("source_size").over(everything)
    listed = listed.withColumn("full", F.col("most") * F.sum("weight").over(onward) <= (total - before) * F.col("weight"))
    left = total - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    shared = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(left * F.col("weight") / shared)
    return listed.select("source", "source_size", "documents", target.alias("target"))


def _settle(held: Column, new: Column, level: int) -> Column:
    """Pass words between two documents until one is decided: ``held``, and the ``done`` one."""
    a, b, size_a, size_b = held["words"], new["words"], held["size"], new["size"]
    to_new, to_held = F.least(a, size_b - b), F.least(b, size_a - a)
    chance = F.pmod(F.xxhash64(held["doc_id"], new["doc_id"], F.lit(level)), F.lit(1 << 40)) / F.lit(float(1 << 40))

    def outcome(rest: Column, words: Column, done: Column, taken: int) -> Column:
        return F.struct(
            F.struct(rest["size"].alias("size"), rest["doc_id"].alias("doc_id"), words.alias("words"), rest["base"].alias("base")).alias("held"),
            F.struct(done["size"].alias("size"), done["doc_id"].alias("doc_id"), (done["base"] + taken).alias("copies")).alias("done"),
        )

    return F.when(
        chance * (to_new + to_held) < to_held,
        F.when(a <= size_b - b, outcome(new, a + b, held, 0)).otherwise(outcome(held, a + b - size_b, new, 1)),
    ).otherwise(F.when(b <= size_a - a, outcome(held, a + b, new, 0)).otherwise(outcome(new, a + b - size_a, held, 1)))


def _round_groups(rows: DataFrame, level: int) -> DataFrame:
    """Per group: the documents decided, and the one that carries the remainder."""
    item = F.struct("size", "doc_id", "words", "base")
    groups = rows.groupBy("source", "group").agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
    none = F.expr("cast(array() as array<struct<size: bigint, doc_id: bigint, copies: int>>)")

    def step(state: Column, new: Column) -> Column:
        # The pair's outcome is computed once, as the only element of an array.
        return F.transform(
            F.array(_settle(state["held"], new, level)), lambda x: F.struct(x["held"].alias("held"), F.concat(state["done"], F.array(x["done"])).alias("done"))
        )[0]

    first = F.struct(F.col("items")[0].alias("held"), none.alias("done"))
    return groups.select("source", "group", F.aggregate(F.slice("items", 2, F.size("items")), first, step).alias("state")).select("source", "group", "state.*")


def _finish(state: DataFrame) -> DataFrame:
    """Decide the last document of each source, and let one other make up for the words it adds or lacks."""
    held = F.col("held")
    up = 2 * held["words"] >= held["size"]
    over = F.when(up, held["size"]).otherwise(0) - held["words"]
    last = F.struct(held["size"].alias("size"), held["doc_id"].alias("doc_id"), (held["base"] + up.cast("int")).alias("copies"))
    # Too many words: a document taken once more than the others could go; too few: one could come.
    movable = F.filter("done", lambda x: (x["copies"] > F.col("held.base")) == (F.col("over") > 0))
    best = F.array_min(F.transform(movable, lambda x: F.struct(F.abs(x["size"] - F.abs("over")).alias("off"), x["doc_id"].alias("doc_id"))))
    moved = lambda x: F.when((x["doc_id"] == F.col("best.doc_id")) & (F.col("best.off") < F.abs("over")), -F.signum("over").cast("int")).otherwise(0)
    decided = F.transform("done", lambda x: F.struct(x["size"].alias("size"), x["doc_id"].alias("doc_id"), (x["copies"] + moved(x)).alias("copies")))
    state = state.withColumn("over", over).withColumn("best", best)
    return state.select("source", F.explode(F.concat(decided, F.array(last))).alias("x")).select("source", "x.*")


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Per document: ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` words."""
    size = F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")
    sizes = saved(documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).alias("source"), size.alias("size")), "sizes")
    targets = saved(source_targets(sizes, weights, max_copies), "targets")
    # Sources are compared null-safe, so that a null source finds its target.
    rows = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select("d.*", "t.source_size", "t.target", "t.documents")
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("base", F.floor(mean + 1e-12).cast("int")).withColumn("words", F.greatest(F.lit(0.0), mean - F.col("base")) * F.col("size"))
    open_ = F.col("words") > 0
    groups = F.ceil(F.col("documents") / GROUP)
    level_rows = rows.where(open_).withColumn("group", F.pmod(F.xxhash64("doc_id"), groups))
    decided = [rows.where(~open_).select("source", "size", "doc_id", F.col("base").alias("copies"))]
    most = targets.agg(F.max("documents")).first()[0] or 0
    level, width = 0, -(-most // GROUP)
    while True:
        state = saved(_round_groups(level_rows, level), "mix")
        if width <= 1:
            decided.append(_finish(state))
            break
        decided.append(state.select("source", F.explode("done").alias("x")).select("source", "x.*"))
        level_rows = state.select("source", F.floor(F.col("group") / GROUP).alias("group"), "held.*")
        level, width = level + 1, -(-width // GROUP)
    mixed = reduce(DataFrame.unionByName, decided).alias("m")
    return mixed.join(targets.alias("t"), F.col("m.source").eqNullSafe(F.col("t.source"))).select(
        "m.doc_id", "m.size", "t.source_size", "t.target", (F.col("m.size") * F.col("m.copies")).alias("taken"), "m.copies"
    )
