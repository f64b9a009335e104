"""URL filter: host and path rules, then a vocabulary of strict and soft terms."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.tables import read_table

#: One of these in a URL is enough to reject it.
STRICT_TERMS = ("adult", "casino", "escort", "gambling", "malware", "phishing", "pills", "porn", "spam", "viagra",
                "warez", "xxx")
#: Several different ones are needed.
SOFT_TERMS = ("ads", "bet", "bets", "bonus", "cheap", "click", "deals", "free", "offer", "promo", "track", "win")

#: Verdict and URL prefix (host, then path) of the rules that come before the vocabulary.
DEFAULT_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
                 ("block", "net/es/"), ("block", "net/fr/"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits a host or its subdomains and starts the path; else null."""
    ordered = sorted(rules, key=lambda r: -len(r[1]))
    fits = []
    for verdict, rule in ordered:
        name, slash, rest = rule.partition("/")
        fits.append((((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), rule, verdict))
    null = F.lit(None).cast("string")
    return tuple(F.coalesce(null, *[F.when(x[0], F.lit(x[i])) for x in fits]) for i in (1, 2))


@lru_cache(maxsize=4)
def _automaton(terms: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, term)
    found.make_automaton()
    return found


def term_hits(text: str, terms: tuple[str, ...]) -> set[str]:
    """The terms that occur in a lower-case text with no letter or digit on either side."""
    found = set()
    for end, term in _automaton(terms).iter(text) if terms else ():
        start = end + 1 - len(term)
        if not (start and text[start - 1].isalnum() or text[end + 1:end + 2].isalnum()):
            found.add(term)
    return found


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules=DEFAULT_RULES,
               strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
               soft_limit: int = 2) -> DataFrame:
    """One row per page: its key, ``host``, ``path``, ``rule``, ``verdict``, ``n_strict`` and ``n_soft``.

    The longest rule that fits decides.  Without one, a URL is blocked on one
    strict term or ``soft_limit`` different soft terms, counted as whole words.
    A null or malformed URL has an empty host and path, fits no rule, and is
    judged by its terms alone; repeated rows are judged each.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"))
    strict, soft = tuple(strict), tuple(soft)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = [(x or "").lower() for x in batch.column(1).to_pylist()]
            hits = [pa.array([len(term_hits(x, terms)) for x in urls], pa.int64()) for terms in (strict, soft)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *hits], ["key", "url", "n_strict", "n_soft"])

    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"key {kind}, url string, n_strict bigint, n_soft bigint")
    parts = counted.select("key", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                           "n_strict", "n_soft")
    rule, said = longest_rule(F.col("host"), F.col("path"), rules)
    own = F.when((F.col("n_strict") > 0) | (F.col("n_soft") >= soft_limit), "block").otherwise("allow")
    return parts.select(F.col("key").alias(key), "host", "path", rule.alias("rule"),
                        F.coalesce(said, own).alias("verdict"), "n_strict", "n_soft")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every row of ``pages``."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
