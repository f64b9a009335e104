"""The query surface of the raw zone: a session view, filters and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_view(spark: SparkSession, df: DataFrame, name: str, sql: str | None = None,
             args: dict | None = None) -> DataFrame:
    """Register or replace session view ``name`` over ``df`` and run ``sql`` (named ``:params``) on it."""
    df.createOrReplaceTempView(name)
    if sql is None:
        return spark.table(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def filter_select(df: DataFrame, predicate: Column | str, cols: tuple[str, ...] | list[str] = ("*",)) -> DataFrame:
    """Rows satisfying ``predicate`` (SQL text or a Column), projected to ``cols``.

    A comparison with null is not true, so ``CustomerId > 10`` drops both 10
    and null customers.
    """
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(cond).select(*cols)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows, in ``order_by`` order so that the preview repeats.

    Ordering plus limit plans as a top-k (each task keeps its best ``n``), not
    a full sort.  Show it with ``show(n, truncate=False)`` to keep every cell whole.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
