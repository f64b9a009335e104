"""Comparison of two raw collections, as after a move between stores.

Each collection is digested once: its documents' ids and fingerprints are stored in
parts by id, with a checksum of each part.  Two collections are then compared by
their checksums, and only the parts that differ are read document by document.  A
digest takes about 60 bytes a document and serves any number of comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DIGESTS = "doc_id string, fingerprint string, copies bigint, part int"
_SUMMARY = ["part", "copies", "low", "high"]


def digest_collection(docs: DataFrame, path: str, parts: int = 256) -> None:
    """Store the digest of document rows at ``path``; collections to be compared need equal ``parts``.

    Rows alike in id, load, load time and document, character for character, are
    counted before they are moved, so many copies of one are no burden.
    """
    spark = docs.sparkSession
    whole = F.to_json(F.array("load_id", F.unix_micros(F.col("loaded_at").cast("timestamp")).cast("string"), "doc"))
    (docs.groupBy("doc_id", F.md5(whole).alias("fingerprint")).agg(F.count("*").alias("copies"))
     .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).repartition("part")
     .write.mode("errorifexists").partitionBy("part").parquet(f"{path}/documents"))
    # Sums of half hashes don't depend on the order of rows, and stay within 64 bits.
    value = F.xxhash64("doc_id", "fingerprint", "copies")
    (_digests(spark, path).groupBy("part")
     .agg(F.sum("copies").alias("copies"), F.sum(value.bitwiseAND(0xFFFFFFFF)).alias("low"),
          F.sum(F.shiftrightunsigned(value, 32)).alias("high"))
     .withColumn("parts", F.lit(parts)).coalesce(1).write.mode("errorifexists").parquet(f"{path}/summary"))


def _digests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DIGESTS).parquet(f"{path}/documents")


def differing_parts(spark: SparkSession, original: str, copy: str) -> list[int]:
    """Parts whose checksums differ between two digests."""
    sides = [{tuple(r) for r in spark.read.parquet(f"{path}/summary").select("parts", *_SUMMARY).collect()}
             for path in (original, copy)]
    if len({row[0] for side in sides for row in side}) > 1:
        raise ValueError("the digests were made with different numbers of parts")
    return sorted({row[1] for row in sides[0] ^ sides[1]})


def compare_digests(spark: SparkSession, original: str, copy: str) -> DataFrame:
    """One row per document id whose documents differ: ``difference``, ``n_original`` and ``n_copy``.

    ``difference`` is ``missing`` from the copy, ``extra`` in it, ``doubled`` if
    both hold the id but in unequal numbers, else ``changed``.
    """
    parts = differing_parts(spark, original, copy)
    sides = [_digests(spark, path).where(F.col("part").isin(parts)).select(
        "doc_id", "fingerprint", *[(F.col("copies") if path == side else F.lit(0)).cast("long").alias(name)
                                   for name, side in (("n_original", original), ("n_copy", copy))])
             for path in (original, copy)]
    alike = sides[0].unionByName(sides[1]).groupBy("doc_id", "fingerprint").agg(
        F.sum("n_original").alias("n_original"), F.sum("n_copy").alias("n_copy"))
    found = alike.groupBy("doc_id").agg(
        F.sum("n_original").alias("n_original"), F.sum("n_copy").alias("n_copy"),
        F.max(F.col("n_original") != F.col("n_copy")).alias("differs")).where("differs")
    difference = (F.when(F.col("n_copy") == 0, "missing").when(F.col("n_original") == 0, "extra")
                  .when(F.col("n_original") != F.col("n_copy"), "doubled").otherwise("changed"))
    return found.select("doc_id", difference.alias("difference"), "n_original", "n_copy")


def compare_collections(spark: SparkSession, original: DataFrame, copy: DataFrame, work_dir: str,
                        parts: int = 256) -> DataFrame:
    """Digest two collections' document rows under ``work_dir`` and compare them."""
    paths = [f"{work_dir.rstrip('/')}/{name}" for name in ("original", "copy")]
    for docs, path in zip((original, copy), paths):
        digest_collection(docs, path, parts)
    return compare_digests(spark, *paths)
