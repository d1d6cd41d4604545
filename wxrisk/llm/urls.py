"""Allowing and blocking URLs by pattern rules.

Rules are regular expressions, and running every rule on every URL costs their
product. Each rule is therefore indexed by one literal token that a matching
URL must contain: the one that the fewest URLs hold. A URL's own tokens fetch
the rules worth trying, and only those run.

Everything is a DataFrame expression; a rule table of any size joins on its
tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = "rule string, verdict string, host string, path string, pattern string, tokens array<string>"

#: Paths that lead to no running text, and the token each must contain.
PAGES_WITHOUT_TEXT = (
    ("login", r"/(?:user/)?login(?:[/.?]|$)"),
    ("signup", r"/signup(?:[/.?]|$)"),
    ("cart", r"/(?:shop/)?cart(?:[/.?]|$)"),
    ("checkout", r"/checkout(?:[/.?]|$)"),
    ("admin", r"/(?:wp-)?admin(?:[/.?]|$)"),
    ("cgi", r"/cgi-bin/"),
)
#: Words that mark a host as unwanted where they stand between dots or hyphens.
UNWANTED_HOST_WORDS = ("adult", "casino", "porn", "spam", "xxx")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both empty without a ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    rest = F.regexp_extract(rest, r"^[^?#]*+", 0)
    host = F.substring_index(rest, "/", 1)
    return lower_ascii(host), F.substr(rest, F.length(host) + 1)


def tokens(host: Column, path: Column) -> Column:
    """Distinct literal tokens: labels and their hyphenated parts, marked with a
    leading dot, and the words of the path."""
    labels = F.transform(F.split(host, r"[.-]"), lambda x: F.concat(F.lit("."), x))
    words = F.filter(F.split(lower_ascii(path), r"[^0-9a-z]+"), lambda x: x != "")
    return F.array_distinct(F.concat(labels, words))


def site_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules of (verdict, host/path): the host and its subdomains, and paths
    that begin alike."""
    rows = spark.createDataFrame(rules, "verdict string, rule string")
    host = F.substring_index("rule", "/", 1)
    path = F.substr("rule", F.length(host) + 1)
    # In a longer path a rule's last word may go on, so it is no token then.
    whole = F.regexp_extract(path, r"^(?:.*[^0-9A-Za-z])?", 0)
    quote = lambda text: F.regexp_replace(text, r"([^0-9A-Za-z/])", r"\\$1")
    return rows.select(
        "rule", "verdict", host.alias("host"), path.alias("path"),
        F.concat(F.lit(r"^(?:[^/]*\.)?"), quote(host), quote(path)).alias("pattern"), tokens(host, whole).alias("tokens"))


def general_rules(spark: SparkSession) -> DataFrame:
    """Rules that hold where no site rule fits: unwanted hosts, pages without text."""
    rows = [("path:" + word, "block", None, None, "(?i)" + pattern, [word]) for word, pattern in PAGES_WITHOUT_TEXT]
    rows += [("host:" + word, "block", None, None, rf"^(?:[^/]*[.-])?{word}(?:[.-]|/|$)", ["." + word]) for word in UNWANTED_HOST_WORDS]
    return spark.createDataFrame(rows, RULES)


def judged(urls: DataFrame, key: str, sites: DataFrame, general: DataFrame) -> DataFrame:
    """Judge every row of ``urls`` (``key``, url).

    Returns the key, host, path, rule (the longest site rule that fits, else
    null), verdict (that rule's; else block if a general rule matches, else
    allow) and reason (the rule that decided). A null or malformed URL has an
    empty host and path and is allowed. Every row is returned, repeated ones
    too. Two site rules of one length that both fit are the same text; block
    wins if their verdicts differ.
    """
    host, path = split_url(F.col("url").cast("string"))
    rows = urls.select(F.col(key), host.alias("host"), path.alias("path"))
    places = rows.select("host", "path").distinct()
    held = places.select("host", "path", F.explode(tokens(F.col("host"), F.col("path"))).alias("token"))
    rules = sites.withColumn("site", F.lit(True)).unionByName(general.withColumn("site", F.lit(False)))
    listed = rules.select("rule", "verdict", "pattern", "site", F.explode("tokens").alias("token"))
    often = held.join(listed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    index = (
        listed.join(often, "token", "left").groupBy("rule", "verdict", "pattern", "site")
        .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")).getField("token").alias("token"))
    )
    order = F.struct("site", F.length("rule").alias("length"), (F.col("verdict") == "block").alias("block"), "rule", "verdict")
    best = (
        held.join(index, "token").where(F.expr("regexp_like(concat(host, path), pattern)"))
        .groupBy("host", "path").agg(F.max(order).alias("best"))
    )
    return rows.join(best, ["host", "path"], "left").select(
        key, "host", "path", F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"), F.col("best.rule").alias("reason"))
