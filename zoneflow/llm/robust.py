"""Robust multivariate outliers per group, by minimum covariance determinant.

The mean and covariance of a group are those of its most central rows: from a first
guess, keep the nearest share of the rows, take their mean and covariance, and
repeat.  This is done from several guesses, and the one that ends with the
smallest determinant counts.  Outliers so have no part in what they are measured
by.  A group's state is then blended with that of the wider group it is part of,
the more the smaller it is.  All steps are aggregates over the rows, combined
before the shuffle, and the state between them is a few small rows per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.storage import stored

_BROADCAST_GROUPS = 50_000
#: What is known of the wider group counts as this many rows of each group in it.
_WIDER_ROWS = 40


def join_state(rows: DataFrame, state: DataFrame, on: tuple[str, ...] = ("group",)) -> DataFrame:
    """Rows with their group's state; it is broadcast while it is small."""
    return rows.join(F.broadcast(state) if state.count() <= _BROADCAST_GROUPS else state, list(on))


def _pairs(names: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]


def _factor(moments: DataFrame, names: list[str]) -> DataFrame:
    """Add the Cholesky factor of each group's covariance."""
    for a, b in _pairs(names):
        rest = F.col(f"cov_{a}_{b}")
        for k in names[:names.index(b)]:
            rest = rest - F.col(f"chol_{a}_{k}") * F.col(f"chol_{b}_{k}")
        moments = moments.withColumn(
            f"chol_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if a == b else rest / F.col(f"chol_{b}_{b}"))
    return moments


def _distance(rows: DataFrame, names: list[str]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance, and drop the state."""
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"mean_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"chol_{a}_{b}") * F.col(f"z_{b}")
        rows = rows.withColumn(f"z_{a}", rest / F.col(f"chol_{a}_{a}"))
    total = sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in names), F.lit(0.0))
    return rows.withColumn("distance", total).drop(
        *[c for c in rows.columns if c.startswith(("mean_", "cov_", "chol_", "z_"))])


def _guesses(rows: DataFrame, floors: dict[str, float]) -> DataFrame:
    """First states of each ``group``, numbered by ``start``.

    They differ in shape: that of the quartiles, that of all rows, and that of
    the allowed spreads.
    """
    names = list(floors)
    floor = lambda a, b: F.lit(floors[a] ** 2 if a == b else 0.0)
    known = stored(rows.groupBy("group").agg(
        *[F.percentile_approx(a, [0.25, 0.5, 0.75]).alias(a) for a in names],
        *[F.avg(a).alias(f"avg_{a}") for a in names],
        *[F.covar_pop(a, b).alias(f"all_{a}_{b}") for a, b in _pairs(names)]), "group-spread")
    quartiles = lambda a, b: F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, 2) if a == b else F.lit(0.0)
    middle = lambda a: F.col(a)[1]
    shapes = [(middle, quartiles), (lambda a: F.col(f"avg_{a}"), lambda a, b: F.col(f"all_{a}_{b}")),
              (middle, lambda a, b: F.lit(0.0))]
    return reduce(DataFrame.unionByName, [known.select(
        "group", F.lit(i).alias("start"), *[mean(a).alias(f"mean_{a}") for a in names],
        *[(spread(a, b) + floor(a, b)).alias(f"cov_{a}_{b}") for a, b in _pairs(names)])
        for i, (mean, spread) in enumerate(shapes)])


def _group_state(rows: DataFrame, floors: dict[str, float], chi2_median: float, share: float,
                 steps: int) -> DataFrame:
    """Rows, ``wider`` group, ``depth``, robust mean and covariance of each ``group``."""
    names, one = list(floors), ("group", "start")
    floor = lambda a, b: floors[a] ** 2 if a == b else 0.0
    state = _guesses(rows, floors)
    for _ in range(steps):
        state = stored(_factor(state, names), "group-state")
        measured = _distance(join_state(rows, state), names)
        cut = stored(measured.groupBy(*one).agg(F.percentile_approx("distance", share).alias("cut")), "group-cut")
        central = join_state(measured, cut, one).where(F.col("distance") <= F.col("cut"))
        state = central.groupBy(*one).agg(
            *[F.avg(a).alias(f"mean_{a}") for a in names],
            *[(F.covar_pop(a, b) + floor(a, b)).alias(f"cov_{a}_{b}") for a, b in _pairs(names)])
    state = _factor(state, names)
    determinant = sum((F.log(f"chol_{a}_{a}") for a in names), F.lit(0.0))
    kept = [c for c in state.columns if c not in one]
    state = stored(state.groupBy("group").agg(F.min(F.struct(determinant.alias("size"), "start", *kept)).alias("best"))
                   .select("group", *[F.col(f"best.{c}").alias(c) for c in kept]), "group-state")
    scale = _distance(join_state(rows, state), names).groupBy("group").agg(
        F.count("*").alias("members"), F.first("wider").alias("wider"), F.first("depth").alias("depth"),
        F.greatest(F.percentile_approx("distance", 0.5) / chi2_median, F.lit(1.0)).alias("scale"))
    return state.join(scale, "group").select(
        "group", "wider", "depth", "members", *[f"mean_{a}" for a in names],
        *[(F.col(f"cov_{a}_{b}") * F.col("scale")).alias(f"cov_{a}_{b}") for a, b in _pairs(names)])


def _blended(state: DataFrame, wider: DataFrame, names: list[str], varied: list[str]) -> DataFrame:
    """State of groups drawn to that of their wider groups, by one formula for every size."""
    of_wider = wider.select(F.col("group").alias("wider"), *[
        F.col(c).alias(f"wider_{c}") for c in wider.columns if c.startswith(("mean_", "cov_"))])
    own = F.col("members") / (F.col("members") + _WIDER_ROWS)
    blend = lambda c: own * F.col(c) + (1 - own) * F.col(f"wider_{c}")
    apart = lambda a: own * (1 - own) * F.pow(F.col(f"mean_{a}") - F.col(f"wider_mean_{a}"), 2)
    return state.join(of_wider, "wider").select(
        "group", *[blend(f"mean_{a}").alias(f"mean_{a}") for a in names],
        *[(blend(f"cov_{a}_{b}") + (apart(a) if a == b and a in varied else 0.0)).alias(f"cov_{a}_{b}")
          for a, b in _pairs(names)])


def robust_distances(rows: DataFrame, levels: list[str], floors: dict[str, float], chi2_median: float,
                     varied: list[str] = (), share: float = 0.75, steps: int = 3) -> DataFrame:
    """Add ``distance`` from what is usual in a row's group.

    ``levels`` names the columns that hold a row's groups, never null, from the
    widest to the narrowest; each group lies within one of the level before, and
    groups of different levels have different names.
    ``floors`` names the measures, numbers that are never null, each with the
    spread that is always allowed: without it a measure that is 0 for nearly
    all rows would make an outlier of every other one.  Covariances are scaled
    so that the median distance in a group is at most ``chi2_median``, the
    median of the chi-square distribution with as many degrees of freedom.  In
    ``varied`` measures, groups may rightly differ: how far a group is from its
    wider group there counts as spread.  ``rows`` is read many times; hand in
    stored rows.
    """
    names = list(floors)

    # Every row counts in one group of each level, so all levels are worked out together.
    groups = F.explode(F.array(*[F.struct(F.col(own).alias("group"), F.col(wider).alias("wider"), F.lit(depth).alias("depth"))
                                 for depth, (own, wider) in enumerate(zip(levels, [levels[0], *levels]))]))
    grouped = rows.select(*names, groups.alias("in")).select(*names, "in.*")
    found = stored(_group_state(grouped, floors, chi2_median, share, steps), "group-usual")
    state = found.where("depth = 0")
    for depth in range(1, len(levels)):
        state = stored(_blended(found.where(F.col("depth") == depth), state, names, varied), "group-usual")
    state = stored(_factor(state.drop("wider", "depth", "members"), names), "group-state")
    return _distance(join_state(rows.withColumn("group", F.col(levels[-1])), state), names).drop("group")
