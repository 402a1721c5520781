"""Allow and block rules for URLs, indexed by their rarest literal token.

A rule is a pattern over host and path. ``||`` at its start stands for the host
or any subdomain of it, ``*`` for anything, ``^`` for a place between words;
all else is literal. Each rule is filed under that of its whole words which the
fewest URLs contain. A URL looks up its own words, and only the rules found
there run their regular expression.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``name`` is reported for a listed rule; a general one (no name) only decides where no listed rule fits."""

    pattern: str
    verdict: str
    name: str | None = None


def host_rule(address: str, verdict: str) -> UrlRule:
    """A listed rule for a host with its subdomains and the paths that start with the rule's path."""
    return UrlRule(f"||{address}", verdict, address)


LISTED = (
    host_rule("com/", "allow"),
    host_rule("example.com/en/", "block"),
    host_rule("www.example.com/en/", "allow"),
    host_rule("net/es/", "block"),
    host_rule("net/fr/", "block"),
)
SPAM_WORDS = ("spam", "pills", "casino", "viagra", "xxx", "porn", "jackpot", "betting", "escort", "warez")
GENERAL = tuple(UrlRule(f"^{word}^", "block") for word in SPAM_WORDS)
RULES = LISTED + GENERAL

_RULE_TYPE = "array<array<struct<token: string, regex: string, verdict: string, name: string>>>"


def _regex(pattern: str) -> str:
    """The pattern as a Java regular expression over host and path."""
    start, rest = ("^(?:[^/]*\\.)?", pattern[2:]) if pattern.startswith("||") else ("", pattern)
    special = {"*": "[\\s\\S]*", "^": "(?:^|$|[^A-Za-z0-9])"}
    return start + "".join(special.get(c) or (c if c.isalnum() else f"\\x{{{ord(c):x}}}") for c in rest)


def _tokens(pattern: str) -> list[str]:
    """Words that every matching URL holds whole: with a literal character or a boundary on both sides."""
    return re.findall(r"(?<=[^*A-Za-z0-9])[A-Za-z0-9]+(?=[^*A-Za-z0-9])", pattern)


def _words(address: Column) -> Column:
    return F.array_distinct(F.split(address, "[^A-Za-z0-9]+"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a URL that is null or has no ``://``."""
    parts = r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, parts, 2)


def _index(addresses: DataFrame, rules: tuple[UrlRule, ...]) -> Column:
    """The rules in buckets by the checksum of their rarest token, as a constant of the plan."""
    tokens = sorted({t for rule in rules for t in _tokens(rule.pattern)})
    used = F.array_intersect(_words(F.col("address")), F.lit(tokens).cast("array<string>"))
    counted = addresses.select(F.explode(used).alias("token")).groupBy("token").count()
    rows = {r["token"]: r["count"] for r in counted.collect()}  # one row for each token of a rule at most
    buckets: list[list] = [[] for _ in range(max(len(rules), 1))]
    for rule in rules:
        # a rule without a whole word is filed under the empty one, which every URL looks up
        token = min(_tokens(rule.pattern), key=lambda t: (rows.get(t, 0), t), default="")
        entry = {"token": token, "regex": _regex(rule.pattern), "verdict": rule.verdict, "name": rule.name}
        buckets[zlib.crc32(token.encode()) % len(buckets)].append(entry)
    return F.from_json(F.lit(json.dumps(buckets)), _RULE_TYPE)


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """``pages`` with host, path, rule and verdict, which replace columns of these names.

    Of the listed rules that fit, the longest decides (ties: the last by name); without one, a general
    rule that fits; else the verdict is ``allow``. ``rule`` names the listed rule or is null. A URL that is
    null or has no ``://`` has an empty host and path and is allowed. Every row gives one row.
    """
    host, path = host_and_path(pages["url"])
    address = F.concat(host, path)
    buckets = max(len(rules), 1)
    index = _index(pages.select(address.alias("address")), rules)

    def filed(token: Column) -> Column:
        bucket = F.get(index, (F.crc32(token.cast("binary")) % buckets).cast("int"))
        return F.filter(bucket, lambda r: r["token"] == token)

    rows = pages.select(F.struct(*(pages[f"`{c}`"] for c in pages.columns)).alias("page"), host.alias("host"), path.alias("path"))
    whole = F.concat("host", "path")
    candidates = F.flatten(F.transform(F.array_union(_words(whole), F.array(F.lit(""))), filed))
    rows = rows.withColumn("fitting", F.filter(candidates, lambda r: F.rlike(whole, r["regex"])))
    listed = F.filter("fitting", lambda r: r["name"].isNotNull())
    longest = F.array_max(F.transform(listed, lambda r: F.struct(F.length(r["name"]).alias("length"), r["name"].alias("name"), r["verdict"].alias("verdict"))))
    rows = rows.withColumn("longest", longest)
    general = F.array_min(F.transform("fitting", lambda r: r["verdict"]))
    kept = [F.col(f"page.`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return rows.select(
        *kept, "host", "path", F.col("longest.name").alias("rule"),
        F.coalesce("longest.verdict", F.when(general == "block", general), F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page, whether its URL may be used, and the rule that says so."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
