"""Find benchmark items in documents, also when their numbers, names or units were changed.

Texts become templates: a number, a name (a capitalised word inside a sentence)
and a unit after a number each turn into a placeholder of their type; all other
words are lower-cased and punctuation is dropped.  Scripts that are written
without spaces are cut into characters, which count as words.

*Search.*  Every window of ``SEED_WORDS`` words of every document is looked up among
those of the items.  An item of which four fifths of the words agree in place has
such a window unchanged wherever its changes stand, and the more of them the longer
it is; fewer hits than that rule a place out.

*Check.*  An item and a document are laid over each other as the hits say.  They
match when enough of the item's template words agree in place and the changed
slots are consistent: one value of the item always became the same value in the
document, as it does when a question is given new parameters.  Words put in or left
out part an item into pieces, which are then judged together.

Short items are easily taken for common phrases.  Under ``WHOLE_WORDS`` words, all of
the template must agree, and under ``EQUAL_WORDS`` the words themselves.  So must they
where fewer than ``LITERAL_WORDS`` of the agreed words are other than placeholders, as in
a row of numbers.  An item of one word tells nothing about a document and is not searched.

Null and empty texts match nothing; texts are searched whole, in time proportional to
their length.  Other columns are ignored.  Repeated rows are judged together by their id; empty
tables give an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toponym.llm.tables import saved

SEED_WORDS = 3
WHOLE_WORDS = 9
EQUAL_WORDS = 5
LITERAL_WORDS = 3
MIN_MATCH = 0.8
# Item windows that are sent to all tasks at once, about 50 bytes each; more are joined by a shuffle.
MAX_SENT_WINDOWS = 1_000_000

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml l gal s sec min h hr hrs ms inch inches foot feet yards miles meters metres kilometers kilometres "
    "grams kilograms pounds ounces liters litres gallons seconds minutes hours days weeks months years dollars euros cents percent degrees"
).split()

# Marks of numbers, names and units, and the sign that stands for a separator inside a number.
_N, _P, _U, _DOT = "\u0001", "\u0002", "\u0003", "\u0004"
_MARKS = _N + _P + _U
# Characters of scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\\x{20000}-\\x{3ffff}]\\p{M}*+"
_NAME = "\\p{Lu}(?<=[\\p{Ll},;:] .)[\\p{L}\\p{M}]*"


def _clean(text: Column) -> Column:
    """Words parted by single spaces; names, numbers and units begin with the mark of their type."""
    # What stands before a character is looked at only where the character itself fits.
    steps = (
        ("[\u0001-\u0004]", " "),
        ("[.,:/](?<=\\p{N}.)(?=\\p{N})", _DOT),
        (_UNSPACED, " $0 "),
        (_NAME, f"{_P}$0"),
        (f"\\p{{N}}(?<![\\p{{L}}\\p{{N}}{_DOT}].)[\\p{{N}}{_DOT}]*", f" {_N}$0 "),
        (f"({_N}[^ ]+ +)({'|'.join(UNITS)})\\b", f"$1{_U}$2"),
        (f"[^\\p{{L}}\\p{{M}}\\p{{N}}{_N}{_P}{_U}{_DOT}]+", " "),
    )
    for pattern, replacement in steps:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(F.lower(text))


def _template(clean: Column) -> Column:
    """The template words of a cleaned text: every marked word becomes its mark."""
    words = F.regexp_replace(clean, f"([{_N}{_P}{_U}])[^ ]*", "$1")
    return F.split(F.nullif(words, F.lit("")), " +")


def _seed(words: Column, at: Column, size: int = SEED_WORDS) -> Column:
    """Hash of the ``size`` words from ``at`` on, or of those that are left."""
    return F.xxhash64(*(F.get(words, at + k) for k in range(size)))


def _in_runs(pairs: Column) -> Column:
    """The agreed pairs that stand in a run of at least ``SEED_WORDS`` agreed ones."""
    place = lambda k: F.get(pairs, k)["place"]
    runs = lambda k: [(k >= d) & (place(k - d + SEED_WORDS - 1) - place(k - d) == SEED_WORDS - 1) for d in range(SEED_WORDS)]
    return F.filter(pairs, lambda _, k: reduce(Column.__or__, (F.coalesce(r, F.lit(False)) for r in runs(k))))


def _verdict(pairs: str, min_match: float) -> Column:
    """Share of the item's words among the agreed ``pairs``, slots that differ, and whether that is a leak."""
    slots = F.filter(pairs, lambda p: p["ours"].rlike(f"^[{_N}{_P}{_U}]"))
    slots = F.array_distinct(F.transform(slots, lambda p: F.struct(p["our_word"].alias("ours"), p["their_word"].alias("theirs"))))
    matched = F.size(F.array_distinct(F.transform(pairs, lambda p: p["place"]))) / F.col("length")
    consistent = F.size(slots) == F.size(F.array_distinct(F.transform(slots, lambda s: s["ours"])))
    changed = F.size(F.filter(slots, lambda s: s["ours"] != s["theirs"]))
    literal = F.size(F.filter(pairs, lambda p: ~p["ours"].rlike(f"^[{_N}{_P}{_U}]")))
    equal = ((F.col("length") >= EQUAL_WORDS) & (literal >= LITERAL_WORDS)) | ~F.exists(pairs, lambda p: p["our_word"] != p["their_word"])
    enough = matched >= F.when(F.col("length") < WHOLE_WORDS, 1.0).otherwise(min_match)
    return F.struct(matched.alias("matched"), changed.alias("changed_slots"), (enough & consistent & equal).alias("leak"))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    min_match: float = MIN_MATCH,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``matched``: share of the item's template words found; ``changed_slots``:
    numbers, names and units that differ; ``at``: the first word of the match.
    """
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).where("text is not null")
    bare = lambda clean: F.split(F.translate(clean, _MARKS, ""), " +")
    items = benchmark.select(F.col(item_id).alias("item_id"), _clean(F.col(text).cast("string")).alias("clean")).distinct()
    items = items.select("item_id", bare(F.col("clean")).alias("item_words"), _template(F.col("clean")).alias("item")).where("item is not null")
    items = saved(items.withColumn("length", F.size("item")).where("length > 1"), "items")
    # Inside a sentence, the capital that an item begins with makes its first word a name.
    seed = _seed(F.col("item"), F.col("item_at"))
    named = F.when(F.col("item_at") == 0, F.xxhash64(F.lit(_P), *(F.get("item", F.lit(k)) for k in range(1, SEED_WORDS))))
    sizes = [r[0] for r in items.select(F.least("length", F.lit(SEED_WORDS))).distinct().collect()] or [SEED_WORDS]
    # So many hits are left when as many words as allowed are changed, or when the item is in pieces of one window each.
    kept = F.when(F.col("length") < WHOLE_WORDS, F.col("length")).otherwise(F.ceil(F.col("length") * min_match - 1e-9))
    fewest = F.greatest(F.lit(1), F.least(F.col("length") - SEED_WORDS + 1 - SEED_WORDS * (F.col("length") - kept), F.ceil(kept / SEED_WORDS)))
    windows = items.select("item_id", "item", "length", fewest.cast("int").alias("fewest"), F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("length") - SEED_WORDS))).alias("item_at"))
    hashes = F.explode(F.array_distinct(F.array(seed, F.coalesce(named, seed))))
    windows = saved(windows.select("item_id", "length", "fewest", "item_at", hashes.alias("hash")), "windows")
    windows = F.broadcast(windows) if windows.count() <= MAX_SENT_WINDOWS else windows
    looked_up = docs.select("doc_id", _template(_clean(F.col("text"))).alias("words"))
    looked_up = looked_up.select("doc_id", "words", F.explode(F.when(F.col("words").isNotNull(), F.sequence(F.lit(0), F.size("words") - 1))).alias("at"))
    hashes = [_seed(F.col("words"), F.col("at"), n) for n in sizes]
    looked_up = looked_up.select("doc_id", "at", (F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]).alias("hash"))
    hits = looked_up.join(windows, "hash").groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    hits = hits.agg(F.count("*").alias("hits"), F.first("length").alias("length"), F.first("fewest").alias("fewest"))
    # Places less than an item's length apart may be pieces of one copy.
    by_place = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(by_place) > F.col("length"), F.lit(False)).cast("int")
    hits = hits.withColumn("apart", apart).withColumn("copy", F.sum("apart").over(by_place))
    hits = hits.withColumn("all_hits", F.sum("hits").over(Window.partitionBy("doc_id", "item_id", "copy"))).where("all_hits >= fewest")
    hits = saved(hits.select("doc_id", "item_id", "copy", "shift"), "hits")

    clean = _clean(F.col("text"))
    found = docs.join(hits.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", bare(clean).alias("words"), _template(clean).alias("template"))
    # Only the stretch that an item covers goes on, not the whole text.
    stretch = lambda words: F.transform(F.sequence(F.lit(0), F.size("item") - 1), lambda k: F.get(words, F.col("shift").cast("int") + k))
    laid = hits.join(items, "item_id").join(found, "doc_id").select(
        "doc_id", "item_id", "copy", "shift", "length", F.arrays_zip(
            F.sequence(F.lit(0), F.size("item") - 1).alias("place"), F.col("item").alias("ours"), stretch(F.col("template")).alias("theirs"),
            F.col("item_words").alias("our_word"), stretch(F.col("words")).alias("their_word"),
        ).alias("pairs"),
    )
    agreed = lambda p: (p["ours"] == p["theirs"]) | ((p["place"] == 0) & (p["our_word"] == p["their_word"]))
    each = laid.withColumn("pairs", F.filter("pairs", agreed)).withColumn("one", _verdict("pairs", min_match))
    result = lambda verdict, shift: F.when(verdict["leak"], F.struct(verdict["matched"].alias("matched"), (-verdict["changed_slots"]).alias("same"), (-shift).alias("first")))
    each = each.groupBy("doc_id", "item_id", "copy").agg(
        F.first("length").alias("length"), F.min("shift").alias("shift"), F.max(result(F.col("one"), F.col("shift"))).alias("best"),
        F.flatten(F.collect_list(F.when(~F.col("one.leak"), _in_runs(F.col("pairs"))))).alias("pairs"),
    )
    # Next to a word put in, two pieces may claim one place: the piece with the item's own word has it.
    each = each.withColumn("own", F.transform(F.filter("pairs", lambda p: p["our_word"] == p["their_word"]), lambda p: p["place"]))
    each = each.withColumn("pairs", F.filter("pairs", lambda p: (p["our_word"] == p["their_word"]) | ~F.array_contains("own", p["place"])))
    best = F.coalesce("best", result(_verdict("pairs", min_match), F.col("shift")))
    leaks = each.select("doc_id", "item_id", best.alias("best")).where("best is not null").groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    return leaks.select(
        "doc_id", "item_id", "best.matched", (-F.col("best.same")).alias("changed_slots"), F.greatest(-F.col("best.first"), F.lit(0)).cast("long").alias("at")
    )
