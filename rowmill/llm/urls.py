"""Allowing or blocking pages by their address: by rule, or else by the reputation of their host.

Everything here is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.names import ascii_lower
from rowmill.llm.support.frames import text_or_empty, join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


def extract_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the paths that start with `path`, on a lower-case host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """The `name` and `verdict` of the longest rule that fits; of equally long ones, a block."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    )
    fitting = (
        F.when(rule.fits(host, path), F.struct(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in ranked
    )
    return F.coalesce(*fitting, F.lit(None)).cast("struct<name:string, verdict:string>")


def build_host_edges(pages: DataFrame) -> DataFrame:
    """The links in `html` from the host of `url` to others: `source`, `target` and `weight`.

    The weight is the number of pages with such a link. Pages without a host or html have none.
    """
    linked = F.regexp_extract_all(text_or_empty("html"), F.lit(_LINKED_HOST))
    targets = F.array_distinct(F.transform(linked, ascii_lower))
    source = extract_host(text_or_empty("url")).alias("source")
    return (
        pages.select(source, F.explode(targets).alias("target"))
        .filter((F.col("source") != "") & (F.col("source") != F.col("target")))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def find_seed_hosts(
    pages: DataFrame, rules: Sequence[UrlRule], blocked_words: Sequence[str] = ()
) -> DataFrame:
    """The hosts of `url` whose standing is known beforehand: `host` and `trusted`.

    A host is blocked if one of the words stands between the dots and dashes of its name. Otherwise
    it takes the verdict of the rule for its front page, if there is one.
    """
    host = F.col("host")
    words = F.lit(list(blocked_words)).cast("array<string>")
    by_rule = _longest_matching_rule(host, F.lit("/"), rules)["verdict"] == ALLOW
    trusted = F.when(F.arrays_overlap(F.split(host, "[.-]"), words), False).otherwise(
        by_rule
    )
    hosts = pages.select(extract_host(text_or_empty("url")).alias("host")).distinct()
    return hosts.withColumn("trusted", trusted).dropna()


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], reputation: DataFrame
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the `rule` that fits it, and the `verdict`.

    The verdict is the rule's. Without a rule it is that of the host in `reputation`, a table from
    `host_reputation`, whose `trust` and `distrust` are added too. An unknown host has none of
    either and is allowed. So is a url that is null or lacks `://`; its host and path are empty.
    """
    url = text_or_empty("url")
    located = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    rule = _longest_matching_rule(F.col("host"), F.col("path"), rules)

    def fields(standing: Column) -> Column:
        by_links = F.when(standing["blocked"], BLOCK).otherwise(ALLOW)
        return F.struct(
            rule["name"].alias("rule"),
            F.coalesce(rule["verdict"], by_links).alias("verdict"),
            *(
                F.coalesce(standing[name], F.lit(0.0)).alias(name)
                for name in ("trust", "distrust")
            ),
        )

    return join_lookup(located, F.col("host"), reputation, fields)
