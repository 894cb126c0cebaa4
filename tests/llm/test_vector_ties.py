"""Equally near vectors come by their ids, also if there are more of them than a search keeps."""

from __future__ import annotations

import math

import pytest

from wharf.llm.nearest_vectors import SEARCH_BEAM, nearest

#: The hypotenuse of many right triangles of whole sides.
RADIUS = 5 * 13 * 17 * 29 * 37


def circle(size: int) -> list[list[float]]:
    """Points of whole coordinates at distance ``RADIUS`` from the origin."""
    found: list[list[float]] = []
    a = 0
    while len(found) < size:
        a += 1
        b = math.isqrt(RADIUS**2 - a**2)
        if a**2 + b**2 == RADIUS**2:
            found += [[float(x), float(y)] for x in (a, -a) for y in (b, -b)]
    return found[:size]


@pytest.mark.parametrize("size", [64, 2 * SEARCH_BEAM])
def test_ties_go_to_the_smaller_id(spark, size):
    rows = [(0, [1.0, 0.0, 0.0])] + [(size - i, [1.0, *point]) for i, point in enumerate(circle(size))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(vectors.where("vec_id = 0"), vectors).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(i, i, float(RADIUS)) for i in range(1, 11)]


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(vectors, vectors).count() == 0
