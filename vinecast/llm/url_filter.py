"""Allow or block URLs by pattern rules, indexed by their rarest literal token.

A rule is a host and the start of a path, like ``example.org/en/1``; ``*`` in it
stands for any characters. It fits its host and all subdomains. Each rule is filed
under that of its literal tokens which the fewest URLs hold. The tokens of a URL
fetch the rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The verdict on a URL that no rule fits.
DEFAULT_VERDICT = "allow"
#: The rules of the example job: one top-level domain allowed but for two sections, two language sections by domain.
EXAMPLE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
                 ("com/fr/", "allow"), ("com/de/", "block")]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Literal tokens that a fitting URL holds whole: not next to a wildcard nor cut off by the rule's end.
_RULE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*]|$)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def filed_rules(rules: DataFrame, address_tokens: DataFrame) -> DataFrame:
    """(token, rule, verdict, pattern): each rule under its rarest token, or under the empty one if it has none."""
    slash = F.instr("rule", "/")
    host = F.translate(F.when(slash > 0, F.substring_index("rule", "/", 1)).otherwise(F.col("rule")), UPPER, LOWER)
    path = F.when(slash > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise("/")
    text = F.concat(host, path)
    pattern = F.replace(F.regexp_replace(text, r"([^A-Za-z0-9*])", r"\\$1"), F.lit("*"), F.lit(".*"))
    listed = rules.where("rule IS NOT NULL AND verdict IS NOT NULL").distinct().select(
        "rule", "verdict", F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), pattern).alias("pattern"),
        F.explode_outer(F.array_distinct(F.regexp_extract_all(text, F.lit(_RULE_TOKEN), 0))).alias("token"))
    wanted = listed.select("token").distinct()
    counts = address_tokens.join(wanted, "token", "left_semi").groupBy("token").count()
    rarest = F.struct(F.coalesce("count", F.lit(0)), F.coalesce("token", F.lit("")).alias("token"))
    return (listed.join(counts, "token", "left").groupBy("rule", "verdict", "pattern").agg(F.min(rarest).alias("first"))
            .select("first.token", "rule", "verdict", "pattern"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with the ``host``, ``path``, deciding ``rule`` and ``verdict`` of each URL.

    Of the rules that fit, the longest decides; of equally long ones, one that
    blocks, then the last in order. If none fits, ``rule`` is null and the verdict
    ``DEFAULT_VERDICT``. A null URL, or one without ``://``, has an empty host and
    path, which no rule fits. Each address is judged once, however many rows hold
    it. Columns of ``pages`` with the names of new ones are replaced.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_host(F.col(f"`{url}`")), url_path(F.col(f"`{url}`"))
    placed = pages.select(*kept, host.alias("host"), path.alias("path"), F.concat(host, path).alias("__address"))
    addresses = placed.select("__address").distinct()
    tokens = addresses.select("__address", F.explode(F.array_distinct(F.concat(
        F.split("__address", "[^A-Za-z0-9]+"), F.array(F.lit(""))))).alias("token"))
    order = F.struct(F.length("rule"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    decided = (tokens.join(filed_rules(rules, tokens), "token").where(F.expr("__address RLIKE pattern"))
               .groupBy("__address").agg(F.max(order).alias("best"))
               .select("__address", "best.rule", "best.verdict"))
    return placed.join(decided, "__address", "left").select(
        *kept, "host", "path", "rule", F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the example rules."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(EXAMPLE_RULES, "rule string, verdict string")
    return judge_urls(pages, rules).drop("url")
