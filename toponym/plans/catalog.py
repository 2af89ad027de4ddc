"""Named queries over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` (only the columns it uses) and returns a
lazy DataFrame.  The functions are thin: the work lives in the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toponym.functions import normalize as N
from toponym.functions.dates import utc_day
from toponym.functions.distance import DEFAULT_TIERS, edit_distance as _levenshtein
from toponym.functions.distance import relative_distance as _relative
from toponym.operators import approx, bursts, cascade, clean, clusters, edit_costs, exact, feed_summaries as summaries, match_rates, minhash, place_finder, profile, quality, report, review, similarity
from toponym.plans import gazetteer, incremental, job, pipeline, records
from toponym.session import new_work_path
from toponym.sources import delimited, tables


# ---------------------------------------------------------------- building blocks
def _records(spark: SparkSession, d: str) -> DataFrame:
    return tables.place_records(spark, d, "country_code", "city")


def _gazetteer(spark: SparkSession, d: str) -> DataFrame:
    return tables.gazetteer(spark, d, "cc_fips", "full_name_nd")


def _prepared(spark: SparkSession, d: str, count_records: bool = False) -> pipeline.Prepared:
    if count_records:
        recs = tables.place_records(spark, d, "record_id", "country_code", "city")
        return pipeline.prepare(recs, _gazetteer(spark, d), count_records=True)
    return pipeline.prepare(_records(spark, d), _gazetteer(spark, d))


def _clean_input(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.materialise(clean.clean_input(_records(spark, d)))


def _clean_gazetteer(spark: SparkSession, d: str) -> DataFrame:
    return clean.clean_gazetteer(_gazetteer(spark, d))


def _input_keys(spark: SparkSession, d: str) -> DataFrame:
    return clean.input_keys(_clean_input(spark, d))


def _gazetteer_keys(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.prepare_gazetteer(_gazetteer(spark, d))


def _residue(spark: SparkSession, d: str) -> DataFrame:
    return _prepared(spark, d).residue()


def _tiered(spark: SparkSession, d: str) -> DataFrame:
    return pipeline.match(_prepared(spark, d))


def _candidate_pairs(spark: SparkSession, d: str) -> DataFrame:
    p = _prepared(spark, d)
    return pipeline.materialise(similarity.candidate_pairs(p.residue(), p.gaz_keys))


def _report(spark: SparkSession, d: str) -> DataFrame:
    p = _prepared(spark, d)
    return report.match_report(p.cleaned, pipeline.match(p))


def _pair_records(spark: SparkSession, d: str) -> DataFrame:
    return profile.pair_records(tables.place_records(spark, d, "record_id", "country_code", "city"))


# ---------------------------------------------------------------- normaliser steps
def _per_city(spark: SparkSession, d: str, fn, name: str) -> DataFrame:
    cities = tables.place_records(spark, d, "city").distinct()
    return cities.select("city", fn(F.col("city")).alias(name))


def normalize_name(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct typed city with its matching form."""
    return _per_city(spark, d, N.normalize_name, "name")


def title_case(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct typed city after the title-case step alone."""
    return _per_city(spark, d, N.title_case, "value")


def strip_punctuation(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct typed city after the punctuation step alone."""
    return _per_city(spark, d, N.strip_punctuation, "value")


def remove_noise(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct typed city after the noise-word step alone."""
    return _per_city(spark, d, N.remove_noise, "value")


def squeeze_whitespace(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct typed city after the white-space step alone."""
    return _per_city(spark, d, N.squeeze_whitespace, "value")


# ---------------------------------------------------------------- cleaning and keys
def clean_input(spark: SparkSession, d: str) -> DataFrame:
    """Distinct raw (country, city) records with their normalised name."""
    return _clean_input(spark, d)


def clean_gazetteer(spark: SparkSession, d: str) -> DataFrame:
    """Distinct raw gazetteer (country, name) entries with their normalised name."""
    return _clean_gazetteer(spark, d)


def input_keys(spark: SparkSession, d: str) -> DataFrame:
    """Distinct matching keys of the typed records."""
    return _input_keys(spark, d)


def gazetteer_keys(spark: SparkSession, d: str) -> DataFrame:
    """Distinct matching keys of the gazetteer."""
    return _gazetteer_keys(spark, d)


def blank_flag(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct gazetteer name with the report's Yes/No blank flag."""
    names = tables.gazetteer(spark, d, "full_name_nd").distinct()
    return names.select(
        F.col("full_name_nd").alias("Output_City"),
        report.blank_flag(F.col("full_name_nd")).alias("Output_BlankCity"),
    )


def duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    """Gazetteer keys shared by more than one gazetteer row, with the row count."""
    rows = tables.gazetteer(spark, d, "cc_fips", "full_name_nd").select(
        F.col("cc_fips").alias("Output_CountryCode"),
        N.normalize_name(F.col("full_name_nd")).alias("normalized_geo_city"),
    )
    return quality.duplicate_keys(rows)


# ---------------------------------------------------------------- matching
def exact_match(spark: SparkSession, d: str) -> DataFrame:
    """Every input key left-joined to its equal gazetteer key, tier 0."""
    p = _prepared(spark, d)
    return exact.exact_match(p.keys, p.gaz_keys)


def matched_only(spark: SparkSession, d: str) -> DataFrame:
    """The exact-match rows that found a gazetteer key."""
    return exact.matched_only(exact_match(spark, d))


def unmatched_keys(spark: SparkSession, d: str) -> DataFrame:
    """Input keys the exact match left for the fuzzy tiers."""
    return _residue(spark, d)


def fuzzy_match(spark: SparkSession, d: str) -> DataFrame:
    """One fuzzy tier (25 percent) over the residue, every residue key kept."""
    p = _prepared(spark, d)
    return similarity.fuzzy_match(p.residue(), p.gaz_keys, 25)


def fuzzy_match_absolute(spark: SparkSession, d: str) -> DataFrame:
    """Every input key matched to a gazetteer name at most one edit away."""
    p = _prepared(spark, d)
    return similarity.fuzzy_match_absolute(p.keys, p.gaz_keys, 1)


def best_candidate(spark: SparkSession, d: str) -> DataFrame:
    """The closest gazetteer name within the largest tier for each residue key."""
    p = _prepared(spark, d)
    return similarity.best_candidate(p.residue(), p.gaz_keys, max(DEFAULT_TIERS))


def candidate_pairs(spark: SparkSession, d: str) -> DataFrame:
    """The full similarity join of the residue with the gazetteer at the largest tier."""
    return _candidate_pairs(spark, d)


def top_k_candidates(spark: SparkSession, d: str) -> DataFrame:
    """The three closest gazetteer names per residue key."""
    return similarity.top_k_candidates(_candidate_pairs(spark, d), 3)


def ambiguous_matches(spark: SparkSession, d: str) -> DataFrame:
    """Residue keys whose closest names tie on edits."""
    return similarity.ambiguous_matches(_candidate_pairs(spark, d))


def match_details(spark: SparkSession, d: str) -> DataFrame:
    """Measured distance and next-best margin behind every fuzzy match."""
    return similarity.match_details(_candidate_pairs(spark, d))


def tiered_match(spark: SparkSession, d: str) -> DataFrame:
    """Each input key's match: exact, else the smallest fuzzy tier."""
    return _tiered(spark, d)


def tiered_match_loop(spark: SparkSession, d: str) -> DataFrame:
    """The cascade round by round with a uniqueness gate per round."""
    p = _prepared(spark, d)
    return cascade.tiered_match_loop(p.keys, p.gaz_keys)


def tiered_match_name_dedup(spark: SparkSession, d: str) -> DataFrame:
    """The cascade keeping one fuzzy row per name across countries in each round."""
    p = _prepared(spark, d)
    return cascade.tiered_match_name_dedup(p.keys, p.gaz_keys)


def assert_unique(spark: SparkSession, d: str) -> DataFrame:
    """The tiered matches, after a gate that fails on a repeated input key."""
    return quality.assert_unique(_tiered(spark, d))


# ---------------------------------------------------------------- report
def attach_matches(spark: SparkSession, d: str) -> DataFrame:
    """Every cleaned input row with its key's match."""
    p = _prepared(spark, d)
    return report.attach_matches(p.cleaned, pipeline.match(p))


def match_report(spark: SparkSession, d: str) -> DataFrame:
    """The reconciliation report: one row per distinct typed (country, city)."""
    return _report(spark, d)


def sorted_report(spark: SparkSession, d: str) -> DataFrame:
    """The report numbered in delivery order."""
    return report.sorted_report(_report(spark, d))


def tier_funnel(spark: SparkSession, d: str) -> DataFrame:
    """Keys matched per tier and keys left after it."""
    p = _prepared(spark, d)
    return quality.tier_funnel(pipeline.match(p), p.keys)


def stage_sample(spark: SparkSession, d: str) -> DataFrame:
    """The first ten residue keys in key order."""
    return quality.stage_sample(_residue(spark, d), 10)


def tier_counts_report(spark: SparkSession, d: str) -> DataFrame:
    """Report rows and delivered records per tier, unmatched included."""
    p = _prepared(spark, d, count_records=True)
    return quality.tier_counts_report(report.match_report(p.cleaned, pipeline.match(p)))


# ---------------------------------------------------------------- distances on reviews
def edit_distance(spark: SparkSession, d: str) -> DataFrame:
    """Edit distance of each reviewed pair as stored."""
    reviews = tables.match_reviews(spark, d, "review_id", "input_city", "candidate_name")
    return reviews.select("review_id", _levenshtein(F.col("input_city"), F.col("candidate_name")).alias("edits"))


def relative_distance(spark: SparkSession, d: str) -> DataFrame:
    """Relative edit distance of each reviewed pair after normalising both names."""
    reviews = tables.match_reviews(spark, d, "review_id", "input_city", "candidate_name")
    a, b = N.normalize_name(F.col("input_city")), N.normalize_name(F.col("candidate_name"))
    return reviews.select("review_id", _relative(a, b).alias("score"))


# ---------------------------------------------------------------- profiles
def _full_records(spark: SparkSession, d: str) -> DataFrame:
    return tables.place_records(spark, d, "record_id", "country_code", "city")


def country_match_rates(spark: SparkSession, d: str) -> DataFrame:
    """Per typed country code: records, keys and the share matched exactly or fuzzily."""
    p = _prepared(spark, d, count_records=True)
    return profile.country_match_rates(p.pair_records(), p.keys, pipeline.match(p))


def spelling_variants(spark: SparkSession, d: str) -> DataFrame:
    """Per matched key: distinct raw spellings and records that reached it."""
    p = _prepared(spark, d, count_records=True)
    return profile.spelling_variants(p.cleaned, pipeline.match(p))


def blank_names_report(spark: SparkSession, d: str) -> DataFrame:
    """Typed city values that carry no name once normalised, with their records."""
    return profile.blank_names_report(_full_records(spark, d))


def unknown_country_codes(spark: SparkSession, d: str) -> DataFrame:
    """Typed codes that match no gazetteer code, and the country they probably mean."""
    return profile.unknown_country_codes(
        _full_records(spark, d), tables.gazetteer(spark, d, "cc_fips"), tables.country_codes(spark, d)
    )


def block_pair_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per country: the size of the fuzzy matching work."""
    p = _prepared(spark, d)
    return profile.block_pair_counts(p.residue(), p.gaz_keys)


def cross_country_matches(spark: SparkSession, d: str) -> DataFrame:
    """Unmatched keys whose name exists exactly under another country."""
    p = _prepared(spark, d)
    return profile.cross_country_matches(p.keys, pipeline.match(p), p.gaz_keys)


def gazetteer_near_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """Pairs of gazetteer names of one country one edit apart."""
    return profile.gazetteer_near_duplicates(_gazetteer_keys(spark, d))


def gazetteer_name_collisions(spark: SparkSession, d: str) -> DataFrame:
    """Gazetteer keys reached from several spellings or places."""
    return profile.gazetteer_name_collisions(tables.gazetteer(spark, d, "cc_fips", "full_name_nd", "feature_id"))


def gazetteer_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Per gazetteer country: keys, keys used by matches, and records matched into it."""
    p = _prepared(spark, d, count_records=True)
    tiered = pipeline.match(p)
    rep = report.match_report(p.cleaned, tiered)
    return profile.gazetteer_coverage(p.gaz_keys, tiered, rep)


def unmatched_top_names(spark: SparkSession, d: str) -> DataFrame:
    """The ten most frequent unmatched names per typed country."""
    p = _prepared(spark, d, count_records=True)
    attached = report.attach_matches(p.cleaned, pipeline.match(p))
    return profile.unmatched_top_names(attached, 10)


# ---------------------------------------------------------------- sketches
def approx_key_counts(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct normalised names per typed country code."""
    return approx.approx_key_counts(_records(spark, d))


def approx_length_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate name-length percentiles per country over the input keys."""
    return approx.approx_length_quantiles(_input_keys(spark, d))


def approx_unmatched_heavy_hitters(spark: SparkSession, d: str) -> DataFrame:
    """Unmatched names carried by at least one in a thousand records."""
    p = _prepared(spark, d, count_records=True)
    attached = report.attach_matches(p.cleaned, pipeline.match(p))
    return approx.unmatched_heavy_hitters(attached, p.cleaned.select(F.sum("records")).scalar())


def feed_summaries(spark: SparkSession, d: str) -> DataFrame:
    """Names and delays per calendar month and feed, answered from stored daily summaries."""
    path = new_work_path(spark, "feed-summaries")
    summaries.add_days(tables.place_records(spark, d, "country_code", "city", "source", "recorded_at", "received_at"), path)
    months = summaries.answer_periods(summaries.read_summaries(spark, path), F.trunc("day", "month"))
    return months.withColumnRenamed("period", "month")


# ---------------------------------------------------------------- review
def review_sample(spark: SparkSession, d: str) -> DataFrame:
    """Up to twenty fuzzy matches per tier for human review."""
    return review.review_sample(_tiered(spark, d), 20)


def fit_tier_cutoff(spark: SparkSession, d: str) -> DataFrame:
    """Precision, recall and F1 of each tier as an acceptance rule, best tier chosen."""
    return review.fit_tier_cutoff(tables.match_reviews(spark, d, "review_id", "input_city", "candidate_name", "accepted"))


def learn_match_acceptance(spark: SparkSession, d: str) -> DataFrame:
    """Acceptance probabilities for held-out reviewed pairs (review ids divisible by 5)."""
    reviews = tables.match_reviews(spark, d, "review_id", "input_city", "candidate_name", "accepted").where(
        F.col("accepted").isNotNull()
    )
    held_out = (F.col("review_id") % 5) == 0
    return review.learn_match_acceptance(reviews.where(~held_out), reviews.where(held_out))


def learn_edit_costs(spark: SparkSession, d: str) -> DataFrame:
    """The gazetteer name that is cheapest to reach from held-out accepted names, by learned edit costs."""
    reviews = tables.match_reviews(spark, d, "review_id", "country_code", "input_city", "candidate_name", "accepted").where("accepted")
    held_out = (F.col("review_id") % 5) == 0
    typed = N.normalize_name("input_city")
    path = new_work_path(spark, "edit-costs")
    edit_costs.learn_edit_costs(reviews.where(~held_out).select(typed.alias("typed"), N.normalize_name("candidate_name").alias("intended"))).write.parquet(path)
    asked = pipeline.materialise(reviews.where(held_out).select("review_id", F.col("country_code").alias("blk"), typed.alias("a")))
    names = _gazetteer_keys(spark, d).select(F.col("Output_CountryCode").alias("blk"), F.col("normalized_geo_city").alias("b"))
    found = edit_costs.cheapest_names(asked.select("blk", "a"), names, spark.read.parquet(path))
    return asked.join(found, ["blk", "a"], "left").select("review_id", F.col("b").alias("best_name"), "cost")


# ---------------------------------------------------------------- record-level jobs
def reconcile_records(spark: SparkSession, d: str) -> DataFrame:
    """Every delivered record with its gazetteer match, by record id."""
    recs = tables.place_records(spark, d, "record_id", "country_code", "city", "received_at")
    return records.reconcile_records(recs, _prepared(spark, d))


def quarantine_records(spark: SparkSession, d: str) -> DataFrame:
    """Each record's first quarantine reason; valid and quarantined records land in two tables."""
    checked = records.quarantine_reasons(tables.place_records(spark, d), tables.country_codes(spark, d, "fips_code"))
    path = new_work_path(spark, "quarantine")
    records.write_quarantine(checked, path)
    return spark.read.parquet(path).select("record_id", "reason")


def reconcile_code_mapped(spark: SparkSession, d: str) -> DataFrame:
    """The report with typed country codes mapped onto the gazetteer's list first."""
    return records.reconcile_code_mapped(_records(spark, d), _gazetteer_keys(spark, d), tables.country_codes(spark, d))


# ---------------------------------------------------------------- report files and debug runs
def write_report_csv(spark: SparkSession, d: str) -> DataFrame:
    """The report written as one ordered pipe-delimited file, read back."""
    path = new_work_path(spark, "report-csv")
    delimited.write_report_csv(_report(spark, d), path)
    return delimited.read_report(spark, path)


def write_report_partitioned(spark: SparkSession, d: str) -> DataFrame:
    """The report written as one folder per tier (unmatched included), read back."""
    path = new_work_path(spark, "report-by-tier")
    delimited.write_report_partitioned(_report(spark, d), path)
    return delimited.read_report_partitioned(spark, path)


def reconcile_traced(spark: SparkSession, d: str) -> DataFrame:
    """Row counts at the twenty trace points of a debug run (the report is produced too)."""
    rows, trace = job.reconcile_traced(_records(spark, d), _gazetteer(spark, d))
    rows.write.format("noop").mode("overwrite").save()
    return trace


def tier_snapshots(spark: SparkSession, d: str) -> DataFrame:
    """Per fuzzy tier, every input key as matched-so-far or missing, written per tier and status."""
    p = _prepared(spark, d)
    return job.tier_snapshots(p, pipeline.match(p), new_work_path(spark, "tier-snapshots"))


def reconcile_incremental(spark: SparkSession, d: str) -> DataFrame:
    """The persistent key table after merging every UTC day of records in order."""
    recs = tables.place_records(spark, d, "record_id", "country_code", "city", "received_at")
    return incremental.reconcile_incremental(
        spark, recs, _gazetteer_keys(spark, d), new_work_path(spark, "key-table")
    )


# ---------------------------------------------------------------- clusters and approximate matching
def spelling_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Typed names of a country grouped into components linked by single edits."""
    return clusters.spelling_clusters(_input_keys(spark, d))


def minhash_candidate_match(spark: SparkSession, d: str) -> DataFrame:
    """Exact matches plus fuzzy matches found through MinHash bands instead of all pairs."""
    p = _prepared(spark, d)
    return minhash.minhash_candidate_match(p.keys, p.gaz_keys)


def source_match_rates(spark: SparkSession, d: str) -> DataFrame:
    """Per source feed and tier: distinct records and their share of the feed."""
    recs = tables.place_records(spark, d, "record_id", "source", "country_code", "city")
    return profile.source_match_rates(recs, _report(spark, d))


def match_rate_cube(spark: SparkSession, d: str) -> DataFrame:
    """Records, matches and match rate by region, country, feed and month, with all subtotals."""
    recs = tables.place_records(spark, d, "record_id", "source", "country_code", "city", "recorded_at")
    recs = recs.withColumn("month", F.trunc(utc_day("recorded_at"), "month"))
    counts = match_rates.matched_counts(recs, _report(spark, d), "country_code", "source", "month")
    return match_rates.match_rate_cube(counts, tables.country_codes(spark, d, "fips_code", "region"))


def match_rate_breaks(spark: SparkSession, d: str) -> DataFrame:
    """Per feed, the day on which its match rate changed most."""
    recs = tables.place_records(spark, d, "record_id", "source", "country_code", "city", "received_at")
    recs = recs.withColumn("day", utc_day("received_at"))
    return match_rates.match_rate_breaks(match_rates.matched_counts(recs, _report(spark, d), "source", "day"))


def delivery_bursts(spark: SparkSession, d: str) -> DataFrame:
    """Each feed's arrivals in bursts, and how much of each burst was delivered more than once."""
    return bursts.delivery_bursts(tables.place_records(spark, d, "record_id", "source", "received_at"))


def find_places_in_addresses(spark: SparkSession, d: str) -> DataFrame:
    """Gazetteer names inside typed values that match nothing as a whole, such as addresses."""
    p = _prepared(spark, d)
    return place_finder.find_places(p.residue(), p.gaz_keys)


def verdict_in_force(spark: SparkSession, d: str) -> DataFrame:
    """Every record with the reviewer's verdict on its match that was in force when it arrived."""
    reviews = tables.match_reviews(spark, d, "review_id", "country_code", "input_city", "candidate_name", "reviewed_at", "accepted")
    recs = tables.place_records(spark, d, "record_id", "country_code", "city", "received_at")
    return records.verdicts_in_force(recs, _prepared(spark, d), reviews)


# ---------------------------------------------------------------- gazetteer jobs
def prepare_gazetteer(spark: SparkSession, d: str) -> DataFrame:
    """Each gazetteer entry per country, with the reason why it can't match; usable and other entries land in two tables."""
    checked = gazetteer.check_gazetteer(tables.gazetteer(spark, d), tables.country_codes(spark, d, "fips_code"))
    path = new_work_path(spark, "gazetteer")
    records.write_quarantine(checked, path)
    return spark.read.parquet(path).select("name_id", "country_code", "normalized_geo_city", "reason")


def reconcile_noise_words(spark: SparkSession, d: str) -> DataFrame:
    """The report with ``Avenue`` and ``avenue`` as noise words, next to that with the standard list."""
    return gazetteer.word_list_report(_records(spark, d), _gazetteer(spark, d), ("Avenue", "avenue"))


def suggest_noise_words(spark: SparkSession, d: str) -> DataFrame:
    """Words that keep typed names from matching."""
    return gazetteer.suggest_noise_words(_prepared(spark, d, count_records=True))


def resolve_places(spark: SparkSession, d: str) -> DataFrame:
    """Every delivered record with the id and approved name of its place."""
    return gazetteer.resolve_places(_full_records(spark, d), tables.gazetteer(spark, d))


def reconcile_reviewed(spark: SparkSession, d: str) -> DataFrame:
    """The report with reviewers' verdicts applied."""
    return gazetteer.reviewed_report(_records(spark, d), _gazetteer(spark, d), tables.match_reviews(spark, d))
