"""Quality rules: plain limits, then robust outliers of each language and source.

Everything is built-in DataFrame functions.  Text measures are array
expressions inside the row, so a document never leaves its task; what is
shuffled is sums and quantiles of a few numbers per language and source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.robust import robust_distances
from zoneflow.storage import stored
from zoneflow.tables import read_table

_WHITE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_RUN = 8
#: Median and 0.99999 quantile of the chi-square distribution with four degrees of freedom.
_CHI2_MEDIAN, _CHI2_CUT = 3.357, 28.473


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def text_measures(docs: DataFrame, key: str, text: str, keep: list[str] = ()) -> DataFrame:
    """Word, symbol and repetition counts of every whole text.

    ``n_repeat_words`` counts the words inside eight-word runs that occur twice
    or more in the text, ``n_same_words`` the words equal to the one before.
    A null text has no words.
    """
    rows = docs.select(F.col(key).alias("key"), *[F.col(c).alias(f"group_{i}") for i, c in enumerate(keep)],
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), _WHITE[1:], F.col("text"))
    rows = (rows.withColumn("words", F.array_remove(F.split(spaced, " "), ""))
            .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(_WHITE)) != "")))
    # Hashes of runs of two, four and eight words, each from two of the size before.  The last
    # seven are of shorter ends of the text; no two of them are alike, nor like a whole run.
    after = lambda column, n: F.slice(column, n + 1, F.greatest(F.size(column), F.lit(0)))
    rows = rows.withColumn("runs", F.zip_with("words", after("words", 1), lambda a, b: F.xxhash64(a, b)))
    for n in (2, 4):
        rows = rows.withColumn("runs", F.zip_with("runs", after("runs", n), lambda a, b: F.xxhash64(a, b)))
    return rows.select(
        "key", *[f"group_{i}" for i in range(len(keep))],
        F.size("words").cast("long").alias("n_words"),
        F.char_length(_without(F.col("text"), _WHITE)).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(_without(F.col("text"), _SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter(F.zip_with("words", after("words", 1), lambda a, b: a == b), lambda x: x)).cast("long")
        .alias("n_same_words"),
        F.when(F.size(F.array_distinct("runs")) == F.size("runs"), F.lit(0)).otherwise(_repeated("runs"))
        .cast("long").alias("n_repeat_words"))


def _repeated(runs: str) -> Column:
    """Words covered by runs whose hash occurs more than once.

    The runs are sorted with their positions; equal neighbours are repeats.
    Their positions in order then each add the words not covered by the one
    before.
    """
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array(placed), F.lit(0), lambda total, s: total + _covered(_repeat_places(s)))


def _repeat_places(ordered: Column) -> Column:
    last = F.size(ordered) - 1
    repeats = F.filter(ordered, lambda x, n: (
        ((n > 0) & (F.get(ordered, F.greatest(n - 1, F.lit(0)))["h"] == x["h"]))
        | ((n < last) & (F.get(ordered, F.least(n + 1, last))["h"] == x["h"]))))
    return F.sort_array(F.transform(repeats, lambda x: x["i"]))


def _covered(places: Column) -> Column:
    start = F.struct(F.lit(-_RUN).alias("at"), F.lit(0).alias("n"))
    return F.aggregate(
        places, start,
        lambda s, i: F.struct(i.alias("at"), (s["n"] + F.least(i - s["at"], F.lit(_RUN))).alias("n")),
        lambda s: s["n"])


#: Spread always allowed in each measure; see ``_shape``.
_FLOORS = {"word_length": 0.02, "symbols": 0.008, "same_words": 0.015, "dup_lines": 0.03}


def _shape() -> list[Column]:
    """Measures that don't depend on a text's length, drawn to the usual value where a text is short."""
    smooth = lambda count, of, n: F.col(count) / (F.col(of) + n)
    return [F.log((F.col("word_chars") + 1000) / (F.col("n_words") + 200)).alias("word_length"),
            smooth("n_symbols", "word_chars", 200).alias("symbols"),
            smooth("n_same_words", "n_words", 50).alias("same_words"),
            smooth("n_dup_lines", "n_lines", 10).alias("dup_lines")]


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", by: tuple[str, ...] = ("lang", "source"),
                  least_words: int = 20, most_repeated: int = 30,
                  cut: float = _CHI2_CUT) -> DataFrame:
    """One row per document: its key, text measures, ``base_failed``, ``distance`` and ``kept``.

    A document fails the plain limits with fewer than ``least_words`` words or
    more than ``most_repeated`` percent of its words in repeated runs.  Others
    are rejected if their word length, symbols, stuttered words and repeated
    lines together lie too far from what is usual in their ``by`` group; null
    is a group of its own.  What is usual in a group is blended with what is
    usual in the wider one, here the language and then all documents, so a few
    documents are judged mostly by those.  Word length may differ between
    languages and sources.  A null or empty text fails, and repeated rows are
    judged alike.
    """
    measures = stored(text_measures(docs, key, text, list(by)), "text-measures")
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    levels = {f"level_{n}": F.to_json(F.struct(F.lit(n).alias("level"), *[f"group_{i}" for i in range(n)]))
              for n in range(len(by) + 1)}
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = measures.select("key", *numbers, base.alias("base_failed"), *[g.alias(n) for n, g in levels.items()],
                           *_shape())
    judged = robust_distances(rows, list(levels), _FLOORS, _CHI2_MEDIAN, varied=["word_length"])
    return judged.select(F.col("key").alias(key), *numbers, "base_failed", "distance",
                         (~F.col("base_failed") & (F.col("distance") <= cut)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every row of ``documents``."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
