"""Learned edit costs: what they prefer, an exact search, and held-out accuracy."""

from __future__ import annotations

import os
import random

from tests import model
from toponym.operators import edit_costs
from toponym.plans import catalog


def plain_cost(a, b, costs):
    row = [0.0]
    for c in b:
        row.append(row[-1] + costs.get(("", c), 1.0))
    for x in a:
        new = [row[0] + costs.get((x, ""), 1.0)]
        for j, y in enumerate(b):
            new.append(min(row[j + 1] + costs.get((x, ""), 1.0), new[j] + costs.get(("", y), 1.0), row[j] + (0 if x == y else costs.get((x, y), 1.0))))
        row = new
    return row[-1]


def test_frequent_confusions_cost_less(spark):
    rng = random.Random(1)
    pairs = []
    for k in range(300):
        name = "".join(rng.choice("abcdefgo") for _ in range(8))
        pairs.append((name.replace("o", "0", 1) if k % 2 else name, name))
    pairs += [("abc", "abcz"), ("", ""), ("", "é"), (None, "a")]
    costs = {(r.typed, r.intended): r.cost for r in edit_costs.learn_edit_costs(spark.createDataFrame(pairs, "typed string, intended string")).collect()}
    assert all(0.5 <= c <= 1 for c in costs.values())
    assert costs["0", "o"] == 0.5 < costs["", "z"] and ("", "é") in costs


def test_search_is_exact(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randrange(0, 12)))
    costs = {(x, y): rng.uniform(0.5, 1) for x in ["", *"abcdé"] for y in ["", *"abcd"] if x != y}
    typed, names = {(c, word()) for c in "XYZ" for _ in range(60)}, {(c, word()) for c in "XY" for _ in range(40)}
    found = edit_costs.cheapest_names(
        spark.createDataFrame(sorted(typed), "blk string, a string"),
        spark.createDataFrame(sorted(names), "blk string, b string"),
        spark.createDataFrame([(*k, v) for k, v in costs.items()], "typed string, intended string, cost double"),
    )
    expected = {(c, a, *min((round(plain_cost(a, b, costs), 9), b) for block, b in names if block == c and b)[::-1]) for c, a in typed if c != "Z"}
    assert {tuple(r) for r in found.collect()} == expected


def test_held_out_names(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    intended = {r.review_id: model.normalize(r.candidate_name) for r in spark.read.parquet(f"{tables}/match_reviews.parquet").where("accepted and review_id % 5 = 0").collect()}
    rows = catalog.learn_edit_costs(spark, tables).collect()
    assert len(rows) == len(intended) and {r.review_id for r in rows} == set(intended)
    assert sum(r.best_name == intended[r.review_id] for r in rows) >= 0.9 * len(rows)
