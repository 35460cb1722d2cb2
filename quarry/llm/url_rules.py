"""Allow and block lists for page addresses, looked up in a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """One list entry: ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


# Rules of the default list.
DEFAULT_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Largest list that is shipped whole to every task.
MAX_RULES = 5_000_000


def url_host(url: Column) -> Column:
    """Host after the first ``://`` with A-Z in lower case; empty for NULL or no ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path without query and fragment; empty for NULL or no ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


class UrlTrie:
    """Trie over reversed host labels, then path segments.

    A node is ``[children, paths]``; ``paths`` is a trie over whole segments with the
    rules that end there: ``[children, rule, {rest: rule}]``, where ``rest`` is a last
    segment given only in part (``/en`` also fits ``/english``).
    """

    def __init__(self, rules: Sequence[Rule]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"{len(rules)} rules are too many to ship to every task")
        self.root: list = [{}, None]
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node[0].setdefault(label, [{}, None])
            if node[1] is None:
                node[1] = [{}, None, {}]
            at = node[1]
            *whole, rest = rule.path.split("/")
            for segment in whole:
                at = at[0].setdefault(segment, [{}, None, {}])
            if rest:
                at[2][rest] = _stronger(at[2].get(rest), rule)
            else:
                at[1] = _stronger(at[1], rule)

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits, or None."""
        best, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node[0].get(label)
            if node is None:
                break
            if node[1] is not None:
                best = _stronger(best, self._in_paths(node[1], segments))
        return best

    @staticmethod
    def _in_paths(at: list, segments: list[str]) -> Rule | None:
        best = at[1]
        for i, segment in enumerate(segments):
            if at[2]:
                for n in range(1, len(segment) + 1):
                    best = _stronger(best, at[2].get(segment[:n]))
            at = at[0].get(segment) if i < len(segments) - 1 else None
            if at is None:
                break
            best = _stronger(best, at[1])
        return best


def _stronger(a: Rule | None, b: Rule | None) -> Rule | None:
    """The longer rule; at equal length the longer host, then block before allow."""
    if a is None or b is None:
        return a or b
    return max(a, b, key=lambda r: (len(r.host) + len(r.path), len(r.host), r.verdict == "block"))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The longest fitting rule decides; without one ``rule`` is NULL and the verdict is
    ``default``.  NULL, empty and malformed addresses have an empty host and path, which
    no rule fits.  Repeated rows are judged alike; input columns named like a result are
    replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("struct<rule string, verdict string>")
    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = shared.value
        for hosts, paths in batches:
            found = [trie.find(h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(
                {
                    "rule": pd.Series([r and r.host + r.path for r in found], dtype=object),
                    "verdict": pd.Series([r.verdict if r else default for r in found], dtype=object),
                }
            )

    address = F.col(f"`{url}`")
    parts = pages.withColumns({"host": url_host(address), "path": url_path(address)})
    judged = parts.withColumn("_judged", look_up("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address under the default rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
