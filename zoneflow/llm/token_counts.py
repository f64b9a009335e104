"""Number of tokens of every document, without keeping the ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.tokens import byte_batches, codec, tokenizer_path
from zoneflow.llm.words import cut_batches
from zoneflow.tables import read_table


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 batch_bytes: int = 4 << 20) -> DataFrame:
    """One row per document: its key, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Documents are encoded in batches of about ``batch_bytes`` whatever their
    number, and long texts are cut at white space, where no token can reach
    across, so the counts are those of the whole text.  A null or empty text
    has 0 bytes and tokens; repeated rows are counted each.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(tokenizer).encode
        for batch in cut_batches(batches):
            texts = batch.column(1).to_pylist()
            counts = [len(ids) // 4 for a, b in byte_batches(texts, batch_bytes) for ids in encode(texts[a:b])]
            sizes = [len((x or "").encode()) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                ["key", "n_bytes", "n_tokens"])

    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(lengths, f"key {kind}, n_bytes bigint, n_tokens bigint")
    return out.withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Token counts of ``documents`` by a byte-level vocabulary, marking those over a context of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"),
                          tokenizer or tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
