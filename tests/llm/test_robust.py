"""Robust distances against a plain version with numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from zoneflow.llm.robust import robust_distances

FLOORS = {"a": 0.01, "b": 0.02}


def plain_distances(x, share=0.75, steps=3, chi2_median=1.386):
    """Squared distances from the central rows' mean, by the guess with the smallest determinant."""
    rank = lambda values, p: np.sort(values)[max(math.ceil(p * len(values)), 1) - 1]
    floor = np.diag([f ** 2 for f in FLOORS.values()])
    squares = lambda mean, cov: np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean)
    middle = np.array([rank(c, 0.5) for c in x.T])
    quartiles = np.diag([((rank(c, 0.75) - rank(c, 0.25)) / 1.349) ** 2 for c in x.T])
    ends = []
    for mean, cov in ((middle, quartiles), (x.mean(0), np.cov(x.T, bias=True)), (middle, 0 * floor)):
        cov = cov + floor
        for _ in range(steps):
            near = squares(mean, cov)
            central = x[near <= rank(near, share)]
            mean, cov = central.mean(0), np.cov(central.T, bias=True) + floor
        ends.append((np.linalg.det(cov), mean, cov))
    _, mean, cov = min(ends, key=lambda e: e[0])
    found = squares(mean, cov)
    return found / max(rank(found, 0.5) / chi2_median, 1)


def test_distances_equal_a_plain_version(spark):
    rng = np.random.default_rng(4)
    groups = {"round": rng.normal(0, 1, (300, 2)), "long": rng.normal(0, 1, (200, 2)) @ [[3, 2.9], [0, 0.2]],
              "flat": np.column_stack([rng.normal(0, 1, 50), np.zeros(50)])}
    groups["mixed"] = np.vstack([groups["long"], rng.normal((6, -6), 0.1, (60, 2))])
    rows = [(name, i, *map(float, x)) for name, own in groups.items() for i, x in enumerate(own)]
    table = spark.createDataFrame(rows, "group_name string, i long, a double, b double")
    found = {(r.group_name, r.i): r.distance for r in
             robust_distances(table, ["group_name"], FLOORS, chi2_median=1.386).collect()}
    for name, own in groups.items():
        assert [found[name, i] for i in range(len(own))] == pytest.approx(plain_distances(own), rel=1e-6)
    assert min(found["mixed", i] for i in range(200, 260)) > 13.8  # one row in a thousand is as far
