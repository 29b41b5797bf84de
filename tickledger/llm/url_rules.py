"""Judges URLs by pattern rules that are looked up by their rarest literal token.

Every rule is a regular expression plus the literal tokens that any URL it
fits must contain. The tokens of all URLs are counted, each rule is filed
under the one of its tokens that occurs least, and a URL only runs the
expressions of the rules filed under its own tokens. A rule list of any length
therefore costs a URL a few lookups, not one match per rule.

Two kinds of rules exist. Site rules name a host and a path start; the longest
that fits decides. Where none fits, keyword patterns decide: a URL that fits
one is blocked, any other is allowed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import open_table

_TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    name: str
    verdict: str
    pattern: str
    """Matched against the lower-cased host followed by the path."""
    tokens: tuple[str, ...]
    """Runs of lower-case letters and digits that every fitting URL contains whole."""
    is_site: bool = False


def site_rule(verdict: str, site: str) -> Rule:
    """A rule such as ``example.com/en/``: that host and its subdomains, paths that start with ``/en/``."""
    host, slash, path = site.partition("/")
    tokens = re.findall(_TOKEN, host) + re.findall(_TOKEN + r"(?=[^a-z0-9])", path.lower())
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{_literal(host + slash + path)}", tuple(tokens), True)


def keyword_rule(word: str) -> Rule:
    """Blocks URLs that hold ``word`` as a whole token of the host or path."""
    return Rule(word, "block", rf"(?i)(?:^|[^a-z0-9]){word}(?:[^a-z0-9]|$)", (word,))


def _literal(s: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", s)


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)

#: Words that mark gambling, adult, piracy, advertising and account pages.
BLOCKED_WORDS = (
    "adserver", "adult", "affiliate", "banner", "betting", "bingo", "casino", "checkout", "crack", "doubleclick",
    "escort", "jackpot", "keygen", "login", "nude", "payday", "phishing", "poker", "porn", "roulette", "sex", "signin",
    "slots", "torrent", "viagra", "warez", "xxx",
)

RULES = SITE_RULES + tuple(keyword_rule(w) for w in BLOCKED_WORDS)


def judge_urls(urls: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per distinct ``url`` with ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    ``rule`` is the deciding site rule and ``pattern`` the first keyword that
    fits, each null if none does. A null URL, or one without ``://``, has an
    empty host and path, which no rule fits, so it is allowed. Other columns
    are ignored. An empty table gives an empty result.
    """
    if bare := [r.name for r in rules if not r.tokens]:
        raise ValueError(f"rules without a literal token can't be looked up: {bare}")
    spark = urls.sparkSession
    # Letters A to Z only: lower() would also change others, which hosts keep as they are.
    host = F.translate(F.regexp_extract("url", r"^(?s:.*?)://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract("url", r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    known = urls.select("url").distinct().select(
        "url", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")
    )
    address = F.concat("host", "path")
    tokens = known.select(
        "url", address.alias("address"), F.explode(F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit(f"({_TOKEN})")))).alias("token")
    )

    listed = spark.createDataFrame(
        [(i, r.name, r.verdict, r.pattern, list(r.tokens), r.is_site) for i, r in enumerate(rules)],
        "id int, name string, verdict string, expression string, tokens array<string>, is_site boolean",
    )
    literals = listed.select("id", F.explode("tokens").alias("token"))
    seen = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    # A token that no URL holds comes first: its rule then never runs.
    filed = (
        literals.join(seen, "token", "left")
        .groupBy("id")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token")).getField("token").alias("token"))
        .join(listed.drop("tokens"), "id")
    )

    fits = tokens.join(filed, "token").where(F.expr("rlike(address, expression)"))
    decided = fits.groupBy("url").agg(
        F.max(F.when(F.col("is_site"), F.struct(F.length("name").alias("n"), "name", "verdict"))).alias("site"),
        F.min(F.when(~F.col("is_site"), F.struct("name", "verdict"))).alias("word"),
    )
    return known.join(decided, "url", "left").select(
        "url", "host", "path",
        F.col("site.name").alias("rule"),
        F.col("word.name").alias("pattern"),
        F.coalesce("site.verdict", "word.verdict", F.lit("allow")).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page's URL; repeated pages are each judged."""
    pages = open_table(spark, folder, "pages").select("page_id", "url")
    judged = judge_urls(pages).withColumnRenamed("url", "known_url")
    return pages.join(judged, F.col("url").eqNullSafe(F.col("known_url")), "left").select(
        "page_id", "host", "path", "rule", "verdict", "pattern"
    )
