"""Judges URLs by pattern rules that are indexed by their rarest word.

A URL can only match a rule whose words it all has.  Each rule is filed under
the one of its words that is rarest among the URLs at hand; the words of a URL
fetch the few rules filed under them, and only those run their expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventide.llm.text import ascii_lower

#: The rule table is broadcast up to this many rules and joined by shuffle beyond it.
BROADCAST_RULES = 200_000
WORD = r"[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs that match.

    `example.com/de/` covers a host with its subdomains and paths that start
    as given.  `*free-bets*` covers URLs with these whole words in a row.
    Host rules go before word rules; among equals the longest wins.
    """

    text: str
    verdict: str

    @property
    def by_host(self) -> bool:
        return not self.text.startswith("*")

    @property
    def pattern(self) -> str:
        """Matches a lower-case host followed by the path."""
        if self.by_host:
            return r"\A(?:[^/]*\.)?" + re.escape(self.text)
        return r"(?i)(?<![a-z0-9])" + re.escape(self.text.strip("*")) + r"(?![a-z0-9])"

    @property
    def words(self) -> list[str]:
        """The words that every matching URL has in full; the end of a path prefix may be cut off."""
        text = self.text.lower()
        return re.findall(WORD + (r"(?=[^a-z0-9])" if self.by_host else ""), text)


HOST_RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))
#: Gambling, adult and piracy words that are blocked anywhere in a host or path.
BLOCKED_WORDS = ("adult", "bets", "betting", "casino", "escort", "jackpot", "malware", "phishing", "pills", "poker", "porn",
                 "sex", "slots", "torrent", "viagra", "warez", "xxx")
RULES = HOST_RULES + tuple(Rule(f"*{word}*", "block") for word in BLOCKED_WORDS)


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end; empty without `://`."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, default: str = "allow") -> DataFrame:
    """Per page: page_id, url, host, path, the winning rule (or null) and the verdict.

    Null URLs and those without `://` have an empty host and path and get the
    default verdict.  Rows equal in page_id and url are one page.
    """
    spark = SparkSession.getActiveSession()
    urls = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("target", F.concat("host", "path"))
    words = F.array_distinct(F.regexp_extract_all(ascii_lower(F.col("target")), F.lit(f"({WORD})"), 1))
    worded = urls.withColumn("word", F.explode_outer(words))

    rows = [(rule.text, rule.verdict, rule.pattern, rule.by_host, sorted(set(rule.words))) for rule in rules]
    table = spark.createDataFrame(rows, "rule string, rule_verdict string, pattern string, by_host boolean, words array<string>")
    keys = table.select("rule", F.explode_outer("words").alias("word"))
    if any(not row[4] for row in rows):
        raise ValueError("every rule needs a whole word to be indexed by")
    wrap = F.broadcast if len(rows) <= BROADCAST_RULES else (lambda df: df)
    seen = worded.join(wrap(keys.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("seen"))
    rarest = (keys.join(seen, "word", "left").groupBy("rule")
              .agg(F.min_by("word", F.struct(F.coalesce("seen", F.lit(0)), "word")).alias("word")))
    index = wrap(table.drop("words").join(rarest, "rule").withColumnRenamed("word", "filed_under"))

    fits = (F.col("word") == F.col("filed_under")) & F.expr("target rlike pattern")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct("by_host", F.length("rule").alias("len"), "rule", "rule_verdict")))
    return (worded.join(index, fits, "left").groupBy("page_id", "url", "host", "path").agg(best.alias("best"))
            .select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))
