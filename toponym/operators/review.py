"""Human review: samples to review, and learning from reviewers' verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toponym.functions.distance import DEFAULT_TIERS, relative_distance
from toponym.functions.normalize import normalize_name

# Accented Latin letters and their base letters, position by position, for
# an accent-blind comparison feature.
ACCENTED = "áàâäãåāăąçćčďéèêëēėęěíìîïīįłñńňóòôöõøōőŕřśšşťúùûüūůűųýÿźżž"
UNACCENTED = "aaaaaaaaacccdeeeeeeeeiiiiiilnnnoooooooorrssstuuuuuuuuyyzzz"

# Cyrillic letters that look like Latin ones, and their Latin twins.
CYRILLIC_LOOKALIKES = "аеорсухіјѕ"
LATIN_TWINS = "aeopcyxijs"


def review_sample(tiered: DataFrame, per_tier: int = 20, seed: int = 7, tiers: Sequence[int] = DEFAULT_TIERS) -> DataFrame:
    """Up to ``per_tier`` fuzzy matches per tier, each with an equal chance, repeatable by seed.

    The priority of a row is a hash of the seed and its key, so the sample
    does not depend on partitioning or task order.  ``row_number() <= n``
    keeps at most ``n`` rows per tier in each task before the shuffle.
    """
    fuzzy = tiered.where(F.col("distance_percent").isin(list(tiers)))
    priority = F.xxhash64(F.lit(seed), F.col("Input_CountryCode"), F.col("normalized_city"))
    w = Window.partitionBy("distance_percent").orderBy(priority, "Input_CountryCode", "normalized_city")
    return fuzzy.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= per_tier).drop("_n")


def review_scores(reviews: DataFrame) -> DataFrame:
    """Reviews with a verdict and their relative distance after normalising both names."""
    a, b = normalize_name(F.col("input_city")), normalize_name(F.col("candidate_name"))
    return reviews.where(F.col("accepted").isNotNull()).select(
        "review_id", "accepted", relative_distance(a, b).alias("score")
    )


def fit_tier_cutoff(reviews: DataFrame, tiers: Sequence[int] = DEFAULT_TIERS) -> DataFrame:
    """Precision, recall and F1 of the rule ``score <= t`` per tier; the best tier is chosen.

    Each review is expanded over the (few) tiers, then counted per tier.
    A null score is never accepted.  ``chosen`` marks the highest F1,
    ties going to the smallest tier.
    """
    scored = review_scores(reviews).withColumn(
        "tier", F.explode(F.array(*[F.lit(int(t)) for t in sorted(tiers)]))
    )
    rule = F.coalesce(F.col("score") <= F.col("tier"), F.lit(False))
    counts = scored.groupBy("tier").agg(
        F.sum((rule & F.col("accepted")).cast("long")).alias("tp"),
        F.sum(rule.cast("long")).alias("flagged"),
        F.sum(F.col("accepted").cast("long")).alias("positives"),
    )
    precision = F.try_divide(F.col("tp").cast("double"), F.col("flagged").cast("double"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("positives").cast("double"))
    out = counts.select("tier", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(
        F.col("precision").isNotNull() & F.col("recall").isNotNull() & ((F.col("precision") + F.col("recall")) > 0),
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    out = out.withColumn("f1", f1)
    best = Window.orderBy(F.col("f1").desc_nulls_last(), F.col("tier").asc())
    return out.withColumn("chosen", F.row_number().over(best) == 1).select(
        F.col("tier").cast("int").alias("tier"), "precision", "recall", "f1", "chosen"
    )


def _fold(c: Column) -> Column:
    """Lower case, accents and look-alike Cyrillic letters folded to plain Latin."""
    low = F.lower(c)
    low = F.regexp_replace(low, "\\p{M}+", "")
    return F.translate(F.translate(low, ACCENTED, UNACCENTED), CYRILLIC_LOOKALIKES, LATIN_TWINS)


def _letters(c: Column) -> Column:
    return F.regexp_replace(c, "[^\\p{L}\\p{N}]+", "")


def pair_features(pairs: DataFrame) -> DataFrame:
    """Numeric features of a (typed name, gazetteer name) pair, all built-in expressions.

    Expects ``input_city`` and ``candidate_name``; adds ``features`` as an
    array of doubles.  Only the two texts are used.
    """
    a_raw, b_raw = F.col("input_city"), F.col("candidate_name")
    a_n, b_n = normalize_name(a_raw), normalize_name(b_raw)
    a_f, b_f = _letters(_fold(a_n)), _letters(_fold(b_n))

    def rel(d: Column, n: Column) -> Column:
        return F.coalesce(F.try_divide(d.cast("double"), F.greatest(n, F.lit(1)).cast("double")), F.lit(1.0))

    len_a, len_b = F.length(a_f), F.length(b_f)
    d_fold = F.levenshtein(a_f, b_f)
    d_norm = F.levenshtein(a_n, b_n)
    d_lower = F.levenshtein(F.lower(a_n), F.lower(b_n))
    feats = [
        rel(d_fold, F.greatest(len_a, len_b)),
        rel(d_norm, F.length(a_n)),
        rel(d_lower, F.length(a_n)),
        d_fold.cast("double"),
        F.abs(len_a - len_b).cast("double"),
        (a_f == b_f).cast("double"),
        (F.soundex(a_f) == F.soundex(b_f)).cast("double"),
        (F.substring(a_f, 1, 2) == F.substring(b_f, 1, 2)).cast("double"),
        (F.substring(F.reverse(a_f), 1, 2) == F.substring(F.reverse(b_f), 1, 2)).cast("double"),
        F.length(a_raw).cast("double"),
        F.coalesce(F.length(a_f) == 0, F.lit(True)).cast("double"),
    ]
    return pairs.withColumn("features", F.array(*[F.coalesce(f, F.lit(0.0)) for f in feats]))


def learn_match_acceptance(train: DataFrame, test: DataFrame, seed: int = 11, rounds: int = 60) -> DataFrame:
    """Fit a gradient-boosted classifier on verdicts and score held-out pairs.

    ``train`` has ``input_city``, ``candidate_name`` and boolean
    ``accepted``; ``test`` has ``review_id``, ``input_city`` and
    ``candidate_name``.  Returns ``review_id``, ``p_accept`` in [0, 1] and
    ``accept`` (``p_accept >= 0.5``).  Training runs distributed in Spark ML,
    with ``rounds`` boosting rounds.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    def prep(df: DataFrame) -> DataFrame:
        return pair_features(df).withColumn("fv", array_to_vector("features"))

    fit_rows = prep(train).withColumn("label", F.col("accepted").cast("double"))
    model = GBTClassifier(featuresCol="fv", labelCol="label", maxIter=rounds, maxDepth=4, seed=seed).fit(fit_rows)
    scored = model.transform(prep(test))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("review_id", p.alias("p_accept"), (p >= 0.5).alias("accept"))
