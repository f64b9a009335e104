"""Collections compared by checksums, and batches by quantile sketches."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow import jobs
from zoneflow.functions.codes import currency_code
from zoneflow.plans import comparison, drift
from zoneflow.storage import fresh_dir

AT = dt.datetime(2026, 3, 2, 12)
DOCS = "doc_id string, load_id string, loaded_at timestamp, doc string"


def test_every_difference_is_found_from_few_parts(spark):
    same = [(f"d{i}", "l", AT, f'{{"n": {i}}}') for i in range(300)]
    original = [*same, ("gone", "l", AT, "x"), ("twice", "l", AT, "x"), ("load", "l", AT, None), ("doc", "l", AT, "1.0"),
                ("swap", "l", AT, "a"), ("swap", "l", AT, "b"), ("swap", "l", AT, "b"), (None, "l", AT, "a"),
                ("null", None, AT, "l"), ("alike", "l", AT, "x"), ("alike", "l", AT, "x")]
    copy = [*reversed(same), ("new", "l", AT, "x"), ("twice", "l", AT, "x"), ("twice", "m", AT, "x"),
            ("load", None, AT, "l"), ("doc", "l", AT, "1"), ("swap", "l", AT, "b"), ("swap", "l", AT, "a"),
            ("swap", "l", AT, "a"), (None, "l", AT, "b"), ("null", "l", AT, None), ("alike", "l", AT, "x"),
            ("alike", "l", AT, "x")]
    work = fresh_dir(spark, "compare-test")
    first, second = (spark.createDataFrame(x, DOCS) for x in (original, copy))
    found = comparison.compare_collections(spark, first, second, work, parts=64)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == {
        "gone": ("missing", 1, 0), "new": ("extra", 0, 1), "twice": ("doubled", 1, 2), "load": ("changed", 1, 1),
        "doc": ("changed", 1, 1), "swap": ("changed", 3, 3), None: ("changed", 1, 1), "null": ("changed", 1, 1)}
    assert len(comparison.differing_parts(spark, f"{work}/original", f"{work}/copy")) <= 8
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan or "PartitionFilters: [part" in plan
    back = comparison.compare_digests(spark, f"{work}/copy", f"{work}/original")
    assert {r.doc_id for r in back.where("difference = 'missing'").collect()} == {"new"}
    assert comparison.compare_digests(spark, f"{work}/copy", f"{work}/copy").count() == 0
    comparison.digest_collection(first.where("false"), f"{work}/none", 64)
    assert comparison.compare_digests(spark, f"{work}/none", f"{work}/copy").where("difference <> 'extra'").count() == 0
    comparison.digest_collection(first, f"{work}/other", 8)
    with pytest.raises(ValueError):
        comparison.compare_digests(spark, f"{work}/copy", f"{work}/other")


def _distance(batch, earlier):
    """The exact greatest difference between two distributions' shares."""
    at = np.concatenate([batch, earlier])
    share = lambda x: np.searchsorted(np.sort(x), at, "right") / len(x)
    return np.abs(share(batch) - share(earlier)).max()


def test_batch_distances_are_those_of_all_amounts(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/trade_lines.parquet")
    rows = (lines.distinct().select("batch_date", currency_code("from_currency").alias("code"), "from_currency_amount")
            .where("code is not null and from_currency_amount > 0").toPandas())
    found = {(r.batch_date, r.code): r for r in jobs.batch_amount_drift(spark, sf01).collect()}
    for code, own in rows.groupby("code"):
        dates = own.batch_date.to_numpy()
        amounts = own.from_currency_amount.to_numpy()
        for date in sorted(set(dates))[1:]:
            batch, earlier = amounts[dates == date], amounts[dates < date]
            r = found.pop((date, code))
            exact = _distance(batch, earlier)
            assert (r.n_batch, r.n_earlier) == (len(batch), len(earlier))
            assert r.distance == pytest.approx(exact, abs=0.005)
            limit = 1.95 * np.sqrt(1 / len(batch) + 1 / len(earlier))
            assert r.shifted == (exact > limit) or abs(exact - limit) <= 0.005
    assert not found


def test_drift_is_flagged_and_chance_is_not(spark):
    """Made-up amounts: 150 batches of one distribution, then one in other units."""
    amount = F.exp(8 + F.randn(5)).cast("int") + 1
    lines = spark.range(150 * 400).select(
        F.format_string("b%03d", (F.col("id") / 400).cast("int")).alias("batch_date"), F.lit(" usd").alias("from_currency"),
        amount.alias("from_currency_amount"), "id")
    path = fresh_dir(spark, "drift-test") + "/summaries"
    drift.summarise_batches(lines, path)
    assert drift.judge_batches(spark, path).where("shifted").count() <= 2
    # Later batches need none of the earlier rows.
    last = lines.where("batch_date = 'b149'")
    drift.summarise_batches(last.withColumns({"batch_date": F.lit("c1"), "from_currency_amount": F.col("from_currency_amount") * 2}), path)
    drift.summarise_batches(last.withColumn("batch_date", F.lit("c2")), path)
    assert [(r.batch_date, r.n_earlier, r.shifted) for r in drift.judge_batches(spark, path, since="c").orderBy("batch_date").collect()] \
        == [("c1", 60_000, True), ("c2", 60_400, False)]
