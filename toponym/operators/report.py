"""The reconciliation report: each cleaned input row with its key's match.

The matches are per key; joining them back to the distinct raw spellings is a
left join whose right side has unique keys, so it can only be skewed on the
left, where adaptive execution splits oversized partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toponym.session import shared_dir

REPORT_COLUMNS = [
    "Input_CountryCode",
    "Input_City",
    "Output_CountryCode",
    "Output_City",
    "Output_BlankCity",
    "distance_percent",
]


def blank_flag(name: Column) -> Column:
    """``No`` when the name is not null and not empty after trimming spaces, else ``Yes``."""
    return F.when(name.isNotNull() & (F.trim(name) != F.lit("")), F.lit("No")).otherwise(F.lit("Yes"))


def attach_matches(clean: DataFrame, tiered: DataFrame) -> DataFrame:
    """Every cleaned input row with its key's match; keys with a null part find none.

    A record count per row (``records``) is passed on.
    """
    joined = clean.join(tiered, ["Input_CountryCode", "normalized_city"], "left")
    return joined.select(
        "Input_CountryCode",
        "Input_City",
        "normalized_city",
        "Output_CountryCode",
        "normalized_geo_city",
        "distance_percent",
        *_counts(clean),
    )


def _counts(rows: DataFrame) -> list[str]:
    return ["records"] if "records" in rows.columns else []


def match_report(clean: DataFrame, tiered: DataFrame) -> DataFrame:
    """The six report columns, and ``records`` if the input has it; Output_City is the *normalised* gazetteer name."""
    attached = attach_matches(clean, tiered)
    return attached.select(
        "Input_CountryCode",
        "Input_City",
        "Output_CountryCode",
        F.col("normalized_geo_city").alias("Output_City"),
        blank_flag(F.col("normalized_geo_city")).alias("Output_BlankCity"),
        "distance_percent",
        *_counts(clean),
    )


def report_order() -> list[Column]:
    """Delivery order: tier, matched country and name, then the input; nulls last.

    The input columns break every tie, so the order is total.
    """
    return [
        F.col(c).asc_nulls_last()
        for c in ["distance_percent", "Output_CountryCode", "Output_City", "Input_CountryCode", "Input_City"]
    ]


def with_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Number rows 1..n in a total ``order`` without moving all rows into one task.

    The rows are range-partitioned by the sort, and the sorted result is
    checkpointed so the split is fixed; each range is numbered on its own and
    shifted by the sizes of the ranges before it.  The offsets table has one
    row per partition, a bound known in advance, so it is broadcast.
    """
    shared_dir(df.sparkSession)
    ranged = df.orderBy(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranged.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.col("_offset") + within).cast("long")
    )
    return numbered.drop("_range", "_offset")


def sorted_report(report: DataFrame) -> DataFrame:
    """The report with its 1-based position in delivery order."""
    numbered = with_row_number(report, report_order())
    return numbered.select("row_number", *REPORT_COLUMNS)
