"""Edit distance, relative distance and tier labels.

Distances are Spark's built-in Levenshtein over Unicode code points, case
sensitive (a transposition costs 2).  Tier tests are written as integer
inequalities, ``100 * d <= t * len``, so they never divide and cannot hit
ANSI-mode division errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fuzzy tiers: edit distance as a percentage of the typed name's length,
# tried in ascending order after the exact match (tier 0).
DEFAULT_TIERS: tuple[int, ...] = (10, 15, 20, 25, 30, 35, 40, 45)


def edit_distance(a: Column, b: Column, bound: Column | None = None) -> Column:
    """Levenshtein distance of ``a`` and ``b``.

    With ``bound``, Spark's banded algorithm stops early and returns -1 when
    the distance exceeds the bound.
    """
    if bound is None:
        return F.levenshtein(a, b)
    return F.call_function("levenshtein", a, b, bound)


def relative_distance(a: Column, b: Column) -> Column:
    """``100 * d / length(a)`` as a double; 0 for equal names, null for empty ``a``."""
    d = F.levenshtein(a, b)
    return F.when(a == b, F.lit(0.0)).otherwise(
        F.try_divide((d * 100).cast("double"), F.length(a).cast("double"))
    )


def edit_budget(length: Column, percent: int) -> Column:
    """Largest edit count allowed for a name of ``length`` at ``percent``."""
    return F.floor(length * percent / 100).cast("int")


def tier_label(edits: Column, length: Column, tiers: Sequence[int] = DEFAULT_TIERS) -> Column:
    """Smallest tier ``t`` with ``100 * edits <= t * length``; null beyond the last."""
    expr = None
    for t in sorted(tiers):
        cond = edits * 100 <= length * t
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr.otherwise(F.lit(None).cast("int"))
