"""Document ids for the rows of one load.

Identical rows must get different ids, and a rerun of the same load must give
the same ids whatever the partitioning or task retries.  Rows are therefore
numbered among their identical copies (1..c) and the id hashes the load id,
the row's JSON text and that copy number.

Numbering copies with a window would put every copy of a row in one task,
and one group of copies may hold a large share of a load.  Instead identical
rows are first counted with a partial (map-side) aggregation, which collapses
copies before the shuffle, and each (row, count) is expanded back into its
copies.  Counts above ``chunk`` are cut into chunks that are spread over
tasks before expansion, so no task expands more than ``chunk`` rows of one
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_HEX_DIGITS = 24


def document_id(load_id: Column, content: Column, copy_no: Column) -> Column:
    """24 lower-case hex digits of SHA-256 over ``load_id:content:copy_no``."""
    return F.substring(F.sha2(F.concat_ws(":", load_id, content, copy_no.cast("string")), 256), 1, ID_HEX_DIGITS)


def dealt_by_content(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Deal out rows before they are grouped by all columns, or by the columns ``by``.

    Where few rows share a group, grouping them as they are scanned holds every
    row of a file split in memory.  Dealt out, a task holds its share only.  Rows
    of a group meet if the same scan task read them; a frequent one thus still
    comes from many tasks and shrinks before the grouping's own shuffle.
    """
    return (rows.withColumn("_scan_task", F.spark_partition_id())
            .repartition(*(by or rows.columns), "_scan_task").drop("_scan_task"))


def with_scan_ids(scan: DataFrame, load_id: str, id_col: str = "_id") -> DataFrame:
    """Return the rows of a file scan with a unique ``id_col`` first, made from each row's place in the scan.

    Needs no shuffle.  The splits of a scan are fixed when it is planned, so a
    task that runs again gives its rows the same ids.  Apply it to the scan
    itself, before rows are moved.
    """
    place = F.monotonically_increasing_id()
    return scan.select(document_id(F.lit(load_id), F.lit("row"), place).alias(id_col), *scan.columns)


def with_document_ids(df: DataFrame, load_id: str | Column, id_col: str = "_id",
                      chunk: int = 1_000_000, spread: int | None = None) -> DataFrame:
    """Return ``df``'s rows (same multiset) with a unique, repeatable ``id_col`` first.

    All columns of ``df`` form the row's identity.  ``spread`` is the number of
    tasks that expand very large groups of copies (default: the session's
    default parallelism).
    """
    cols = df.columns
    lid = load_id if isinstance(load_id, Column) else F.lit(load_id)
    content = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    counted = dealt_by_content(df).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))

    small = counted.where(F.col("_copies") <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))

    n_tasks = spread or df.sparkSession.sparkContext.defaultParallelism
    big = (
        counted.where(F.col("_copies") > chunk)
        .select(*cols, "_copies",
                F.explode(F.sequence(F.lit(0), ((F.col("_copies") - 1) / chunk).cast("long"))).alias("_chunk"))
        .repartition(n_tasks, *cols, "_chunk")
        .select(*cols, F.explode(F.sequence(
            F.col("_chunk") * chunk + 1,
            F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk))).alias("_copy"))
    )
    numbered = small.unionByName(big)
    return numbered.select(document_id(lid, content, F.col("_copy")).alias(id_col), *cols)
