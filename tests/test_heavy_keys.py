"""Frequent keys of periods from stored sketches, against exact counts."""

from __future__ import annotations

import json
from collections import Counter

from zoneflow.plans.heavy_keys import heaviest_keys, sketch_batches
from zoneflow.storage import fresh_dir
from zoneflow.tables import read_table


def test_heaviest_keys_of_a_period_are_within_the_stated_error(spark, sf01):
    lines = read_table(spark, sf01, "trade_lines")
    path, tracked = fresh_dir(spark, "sketch-test") + "/sketches", 500
    middle = "2026-04-15"
    for part in (lines.where(lines.batch_date < middle), lines.where(lines.batch_date >= middle)):
        sketch_batches(part, path, ["customer_id"], tracked)
    exact = lines.groupBy("batch_date", "customer_id").count().collect()
    for first, last in (("2026-03-02", "2026-05-31"), ("2026-04-10", "2026-04-20"), (middle, middle)):
        counts = Counter()
        for r in exact:
            if first <= r["batch_date"] <= last:
                counts[r["customer_id"]] += r["count"]
        room = 3.5 / tracked * sum(counts.values())
        found = heaviest_keys(spark, path, first, last, 5, tracked).collect()
        best = [n for _, n in counts.most_common(5)]
        assert len(found) == len(best)
        for r, n in zip(found, best):
            assert abs(r["n_rows"] - counts[json.loads(r["key"])["customer_id"]]) <= room and abs(r["n_rows"] - n) <= room
            assert abs(r["share"] - r["n_rows"] / sum(counts.values())) < 1e-9
    assert heaviest_keys(spark, path, "2020-01-01", "2020-01-02").count() == 0
