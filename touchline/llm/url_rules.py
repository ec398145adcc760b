"""Allow and block rules for URLs, found by hashed host and path expressions.

Each URL is expanded into the expressions a rule for it could be filed under:
every suffix of its host at a label's start, with every prefix of its path that
ends at a slash. Expressions meet the rules in an equi-join on a short prefix
of their SHA-256 digest; the full digest and the rule's whole path confirm a
match, and the longest rule wins. Everything stays in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next slash, question mark or hash.

    ASCII letters are lower-cased; a null, or a URL without ``://``, has none.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text from the host's end up to the next question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def _suffixes(host: Column, most: int) -> Column:
    """The host's ends of one label, two labels and so on, up to ``most``."""
    labels = F.length(host) - F.length(F.replace(host, F.lit("."))) + 1
    return F.transform(F.sequence(F.lit(1), F.least(labels, F.lit(most))), lambda i: F.call_function("substring_index", host, F.lit("."), -i))


def _prefixes(path: Column, most: int) -> Column:
    """The empty prefix and those that end with the path's first slash, its second and so on, up to ``most``."""
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/")))
    return F.transform(
        F.sequence(F.lit(0), F.least(slashes, F.lit(most))),
        lambda i: F.when(i == 0, F.lit("")).otherwise(F.concat(F.call_function("substring_index", path, F.lit("/"), i), F.lit("/"))),
    )


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its
    host and all subdomains where the path starts with the rule's path. The
    longest fitting rule wins; of equally long ones that with the longer host,
    then a block before an allow. A URL without a fitting rule has a null
    ``rule`` and the ``default`` verdict. Repeated rows are judged alike, and
    columns of ``pages`` with one of the four names are replaced.
    """
    filed = rules.select(
        F.col("host").alias("_rule_host"),
        F.col("path").alias("_rule_path"),
        F.col("verdict").alias("_rule_verdict"),
        _digest(F.col("host"), F.regexp_extract("path", r"(?s)^(.*/)?", 0)).alias("_rule_digest"),
    ).withColumn("_rule_key", F.substring("_rule_digest", 1, PREFIX_DIGITS))

    # No rule is filed under a longer host or path than the longest ones have.
    slashes = F.length("path") - F.length(F.replace("path", F.lit("/")))
    longest = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(slashes).alias("slashes")).first()

    # Each distinct URL is expanded once, however many rows carry it.
    urls = pages.select(F.col(url).alias("_url")).where(F.col("_url").contains("://")).distinct()
    parts = urls.select("_url", host_of(F.col("_url")).alias("_host"), path_of(F.col("_url")).alias("_path"))
    hosts = parts.select("_url", "_path", F.explode(_suffixes(F.col("_host"), longest.labels or 1)).alias("_suffix"))
    expressions = hosts.select(
        "_url", "_path", "_suffix", F.explode(_prefixes(F.col("_path"), longest.slashes or 0)).alias("_prefix")
    ).select("_url", "_path", _digest(F.col("_suffix"), F.col("_prefix")).alias("_digest"))
    keyed = expressions.withColumn("_key", F.substring("_digest", 1, PREFIX_DIGITS))
    fits = keyed.join(
        filed,
        (F.col("_key") == F.col("_rule_key"))
        & (F.col("_digest") == F.col("_rule_digest"))
        & F.col("_path").startswith(F.col("_rule_path")),
    )
    strength = F.struct(
        (F.length("_rule_host") + F.length("_rule_path")).alias("length"),
        F.length("_rule_host").alias("host_length"),
        (F.col("_rule_verdict") == "block").alias("block"),
        F.concat("_rule_host", "_rule_path").alias("rule"),
        F.col("_rule_verdict").alias("verdict"),
    )
    best = fits.groupBy(F.col("_url").alias("_best_url")).agg(F.max(strength).alias("_best"))
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return pages.join(best, F.col(url) == F.col("_best_url"), "left").select(
        *[F.col(f"`{c}`") for c in kept],
        host_of(F.col(url)).alias("host"),
        path_of(F.col(url)).alias("path"),
        F.col("_best.rule").alias("rule"),
        F.coalesce(F.col("_best.verdict"), F.lit(default)).alias("verdict"),
    )
