"""The corpus pipeline on the small tables: each stage keeps whole rows of the one before."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    before = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        rows = {r.doc_id: r for r in kept.collect()}
        assert kept.columns == docs.columns
        assert rows.items() <= before.items() and len(rows) > 0.7 * len(before), name
        if name == "quality_rules":
            assert not [i for i in before.keys() - rows.keys()
                        if labels.get(i) == 1 and len((before[i].text or "").split()) >= 20]
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= before.keys()


def test_rows_without_own_ids_are_judged(spark, data_root):
    folder = f"{data_root}/sf0.001"
    passage = next(r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()
                   if len((r.text or "").split()) > 12)
    prose = [" ".join(f"w{(i * 31 + k * k) % 97}ab" for k in range(60)) for i in range(3)]
    table = lambda *rows: spark.createDataFrame([(*r, "en", "a") for r in rows],
                                                "doc_id long, text string, lang string, source string")
    ids = lambda stage, docs: sorted((r.doc_id or 0) for r in stage(spark, docs, folder).collect())
    assert ids(corpus_pipeline.quality_rules, table((None, "too short"), (None, prose[0]), (7, prose[1]))) == [0, 7]
    copies = table((None, prose[0]), (5, prose[0]), (3, prose[0]), (3, prose[0]), (None, prose[1]), (9, prose[2]))
    assert ids(corpus_pipeline.near_dedup, copies) == [0, 3, 9]
    assert ids(corpus_pipeline.decontamination, table((None, passage), (None, prose[0]), (7, prose[1]))) == [0, 7]
