"""Connected components of long chains, and name pairs one edit apart, against brute force."""

from __future__ import annotations

import random

import pytest

from tests import model
from toponym.operators.clusters import cluster_names
from toponym.operators.components import connected_components
from toponym.operators.one_edit import one_edit_pairs


def chain(n: int, smallest_at_ends: bool) -> list[tuple[int, int]]:
    order = list(range(n))
    random.Random(5).shuffle(order)
    if smallest_at_ends:
        order = [0, *(k for k in order if k > 1), 1]
    return list(zip(order[:-1], order[1:], strict=True))


@pytest.mark.parametrize("smallest_at_ends", [False, True])
def test_chain_of_400_is_one_component(spark, smallest_at_ends):
    links = chain(400, smallest_at_ends) + [(900, 901), (901, 901), (901, 900), (950, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(400), 0), 900: 900, 901: 900}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).collect() == []


def test_name_clusters(spark):
    names = ["Aaaa", "Aaab", "Aabb", "Abbb", "Bbbb", "Zzzz", "Zzzy"]
    nodes = spark.createDataFrame([("FR", n) for n in names] + [("IT", "Aaaa")], "blk string, name string")
    found = {(r.blk, r.name): r.cluster for r in cluster_names(nodes).collect()}
    assert found == {**{("FR", n): "Aaaa" for n in names[:5]}, ("FR", "Zzzz"): "Zzzy", ("FR", "Zzzy"): "Zzzy", ("IT", "Aaaa"): "Aaaa"}


def test_one_edit_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    names = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(0, 7))) for _ in range(250)})
    left, right = names[::2] + names[1::4], names[1::2] + names[::4]
    frame = lambda rows, c: spark.createDataFrame([("FR", n) for n in rows] + [(None, "a"), ("FR", None), ("IT", "zzz")], f"blk string, {c} string")
    found = [tuple(r) for r in one_edit_pairs(frame(left, "a"), frame(right, "b"), min_edits=0).collect()]
    expected = {("FR", a, b, d) for a in left for b in right if abs(len(a) - len(b)) < 2 and (d := model.levenshtein(a, b)) <= 1}
    assert len(found) == len(set(found)) and set(found) == expected | {("IT", "zzz", "zzz", 0)}
