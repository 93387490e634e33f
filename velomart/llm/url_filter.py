"""URL verdicts by pattern rules, which are looked up by their rarest literal token."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs that match; site rules (host and start of the path) go before patterns.

    ``literals`` names words that every URL matching the pattern contains between other signs than letters and digits.
    """

    verdict: str
    site: str | None = None
    pattern: str | None = None
    literals: str = ""


SITES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
         Rule("block", "net/es/"), Rule("block", "net/fr/"))
#: Link farms, adult sites, gambling, and advertising or tracking hosts.
PATTERNS = (
    Rule("block", pattern=r"^([^/]*[.-])?spam[.-]", literals="spam"),
    Rule("block", pattern=r"^([^/]*\.)?(link|seo)-farm\.", literals="farm"),
    Rule("block", pattern=r"^([^/]*[.-])?porn[./-]", literals="porn"),
    Rule("block", pattern=r"^([^/]*[.-])?casino[./-]", literals="casino"),
    Rule("block", pattern=r"^ads\.", literals="ads"),
    Rule("block", pattern=r"^adserver\.", literals="adserver"),
    Rule("block", pattern=r"^([^/]*\.)?doubleclick\.", literals="doubleclick"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (from the first ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``); both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def url_tokens(address: Column) -> Column:
    """Distinct runs of letters a-z and digits, in lower case."""
    return F.array_distinct(F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+"))


def rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    """Rules as a table, the form in which long lists are kept: verdict, site, pattern and literals."""
    return spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.site).cast("string").alias("site"),
                 F.lit(r.pattern).cast("string").alias("pattern"), F.lit(r.literals).alias("literals")) for r in rules))))


def _rule_tokens(rules: DataFrame) -> DataFrame:
    """Each rule's verdict, site and regular expression over host and path, once per token that a matching URL has whole."""
    name = F.regexp_replace("site", r"([^A-Za-z0-9/_-])", r"\\$1")
    end = F.when(F.col("site").contains("/"), "").otherwise("(?:/|$)")
    whole = F.regexp_replace("site", "(/.*?)[A-Za-z0-9]+$", "$1")               # a path may go on after the rule's last letter
    literals = F.array_remove(url_tokens(F.coalesce(whole, "literals", F.lit(""))), "")
    missing = F.raise_error(F.concat(F.lit("rule without a literal token: "), F.coalesce("site", "pattern", F.lit("NULL"))))
    return rules.select(
        "verdict", "site", F.coalesce(F.concat(F.lit(r"^(?:[^/]*\.)?"), name, end), "pattern").alias("regex"),
        F.explode(F.when(F.size(literals) == 0, missing).otherwise(literals)).alias("token"))


def judge_urls(pages: DataFrame, keep: list[str], url_col: str = "url", rules: DataFrame | None = None,
               otherwise: str = "allow") -> DataFrame:
    """Columns ``keep`` of every row with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` is a table with the columns of ``rule_table``, of any length; without one, SITES and PATTERNS apply.
    A ``site`` is a host in lower case, alone or with the start of a path, and fits the host's subdomains too.
    Of the site rules that fit, the longest decides and is named in ``rule``; where none fits, the patterns
    decide, and all others get the verdict ``otherwise``.  Between equal rules, block goes before allow.
    A rule without any literal token could not be looked up and raises an error.

    Each rule is filed under the one of its literal tokens that the fewest URLs contain.  A URL's
    tokens fetch the rules filed under them, and only those are tried as regular
    expressions.  Each distinct address is judged once, so repeated URLs cost one lookup.
    NULL URLs and those without ``://`` have an empty host and path, which no site rule fits.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(*keep, F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    tokens = (rows.select("host", "path").distinct()
              .select("host", "path", F.explode(url_tokens(F.concat("host", "path"))).alias("token")))
    wanted = _rule_tokens(rule_table(pages.sparkSession, SITES + PATTERNS) if rules is None else rules)
    seen = tokens.join(wanted.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    filed = wanted.join(seen, "token", "left").groupBy("verdict", "site", "regex") \
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    fits = (tokens.join(filed, "token").filter(F.expr("concat(host, path) RLIKE regex"))
            .groupBy("host", "path").agg(F.max(F.struct(F.length("site").alias("size"), "site", "verdict")).alias("best")))
    # Joined on one new key: both sides are shuffled for it, so adaptive execution can split an address that many rows share.
    judged = rows.withColumn("_address", F.concat("host", "path")).join(
        fits.select(F.concat("host", "path").alias("_address"), "best"), "_address", "left")
    return judged.select(*keep, "host", "path", F.col("best.site").alias("rule"),
                         F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_url_verdicts(spark, root: str) -> DataFrame:
    """Per page: host, path, the site rule that fits, and whether the page may be used."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), ["page_id"])
