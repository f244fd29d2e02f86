"""URL filtering by listed rules and, where none fits, by mined association rules.

Listed rules name a host, with all its subdomains, and the start of a path;
the longest that fits decides.  For other URLs, FP-growth finds combinations
of URL tokens that mostly go with pages labelled bad.  Each mined rule is
indexed by its rarest token, and is checked only for URLs that have it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host and start of path)
LISTED = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
          ("block", "net/fr/"))
LEAST_SUPPORT = 0.001
LEAST_CONFIDENCE = 0.6
LEAST_PAGES = 10
_BAD = "!bad"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a ? or #; empty without a host's ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, listed=LISTED) -> Column:
    """The longest listed rule that fits, as struct<rule, verdict>; null if none does."""
    def fits(rule: str) -> Column:
        rule_host, _, rest = rule.partition("/")
        return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)

    ordered = sorted(listed, key=lambda entry: -len(entry[1]))
    return F.coalesce(*(F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                        for verdict, rule in ordered))


def url_tokens(url: Column) -> Column:
    """The different letter-led parts of a URL after its scheme."""
    rest = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", ""))
    return F.filter(F.array_distinct(F.split(rest, "[^a-z0-9]+")), lambda part: part.rlike("^[a-z]"))


def mine_rules(pages: DataFrame, labels: DataFrame, support: float = LEAST_SUPPORT,
               confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Token combinations that go with bad pages: ``token``, the rarest of them, ``tokens`` and ``confidence``.

    ``labels`` has page_id and bad (boolean).  Rules are mined from two thirds
    of the labelled pages, chosen by id.  A rule holds in at least ``support`` of
    them and in LEAST_PAGES pages, and ``confidence`` of the pages with its
    tokens are bad.  It must be as right on the other third, too, where at least
    a third of LEAST_PAGES pages have its tokens.  Rules that contain another
    rule's tokens are left out.  Null URLs have no tokens and null labels don't
    count; without labels there are no rules.
    """
    marks = labels.where("bad is not null").select("page_id", "bad")
    labelled = pages.select("page_id", url_tokens(F.col("url")).alias("tokens")).join(marks, "page_id")
    kept_out = F.pmod(F.xxhash64("page_id"), F.lit(3)) == 0
    baskets = (labelled.where(~kept_out)
               .select(F.when(F.col("bad"), F.array_append("tokens", F.lit(_BAD))).otherwise(F.col("tokens"))
                       .alias("items")).where("size(items) > 0"))
    support = max(support, min(1.0, LEAST_PAGES / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = (model.associationRules.where(F.col("consequent") == F.array(F.lit(_BAD)))
             .select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    counts = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    rarest = (rules.withColumn("token", F.explode("tokens")).join(counts, "token")
              .groupBy("tokens", "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("token")))
    wider = rules.select(F.col("tokens").alias("fewer"), F.explode("tokens").alias("token"))
    wider = (rules.withColumn("token", F.explode("tokens")).join(wider, "token")
             .where("size(fewer) < size(tokens) and size(array_except(fewer, tokens)) = 0").select("tokens").distinct())
    tried = (labelled.where(kept_out).select("bad", F.col("tokens").alias("own"), F.explode("tokens").alias("token"))
             .join(rarest, "token").where("size(array_except(tokens, own)) = 0")
             .groupBy("tokens").agg(F.avg(F.col("bad").cast("int")).alias("right"), F.count("*").alias("pages"))
             .where((F.col("right") >= confidence) & (3 * F.col("pages") >= LEAST_PAGES)))
    return (rarest.join(wider, "tokens", "left_anti").join(tried, "tokens", "left_semi")
            .select("token", "tokens", "confidence"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of each row of ``pages``.

    ``rule`` is the longest listed rule that fits, or null.  The verdict is that
    rule's; without one, ``block`` if a mined rule fits, else ``allow``.  A URL
    that is null or has no :// has an empty host and path.
    """
    url = F.col("url")
    judged = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("listed", listed_rule(F.col("host"), F.col("path")))
    known = judged.where("listed is null and url is not null").select("url", url_tokens(url).alias("own"))
    blocked = (known.select("url", "own", F.explode("own").alias("token")).join(rules, "token")
               .where("size(array_except(tokens, own)) = 0").select("url").distinct().withColumn("mined", F.lit(True)))
    return judged.join(blocked, "url", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", F.when(F.col("mined"), "block"), F.lit("allow")).alias("verdict"))


def bad_pages(labels: DataFrame) -> DataFrame:
    """page_id and bad, from labels of poor quality or toxic content kept under the page's number."""
    return labels.select(F.col("doc_id").alias("page_id"),
                         F.expr("coalesce(quality = 0, false) or coalesce(toxic = 1, false)").alias("bad"))
