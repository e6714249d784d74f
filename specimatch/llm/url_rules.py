"""URL filters: a site list decides what it covers, rules learnt from those decisions the rest.

A site rule names a host and a path.  It fits the host, all its subdomains and
every path that starts with its own; of several fitting rules the longest wins.

FP-growth then mines combinations of URL tokens (host names, path parts,
parameter names) that go with one verdict among the URLs that the list decided.
Combinations with too little support or confidence are pruned, and so are those
no surer than the same combination with a token less.  The rest are posted
in an inverted index under their rarest token, so that a URL meets only rules
that share a token with it, and each is checked for its other tokens.  Of
several that fit, the surest decides, then the one with more support.

Defined cases: a null URL and one without ``://`` have an empty host and path;
no site rule fits these; a URL that nothing decides is allowed; equal URLs are
judged once and each row gets the verdict; extra columns stay as they are; an
empty table, or a list that decides no URL, leaves nothing to learn from.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specimatch.llm.common import broadcast_if_small

DEFAULT_VERDICT = "allow"
RULES = "rule_host string, rule_path string, verdict string"
LEARNT = "items array<string>, posted string, verdict string, confidence double, support double"


def site_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """(rule_host, rule_path, verdict) from (verdict, "host/path") pairs."""
    return spark.createDataFrame(
        [(rule.partition("/")[0], "/" + rule.partition("/")[2], verdict) for verdict, rule in rules], RULES)


def split_urls(pages: DataFrame) -> DataFrame:
    """(url, host, path) of each distinct URL."""
    url = F.coalesce("url", F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return pages.select("url").distinct().select(
        "url", F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"))


def apply_site_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of the longest rule for each URL that one fits; ties go to the first in order."""
    deepest = rules.select(F.max(F.size(F.split("rule_host", r"\."))).alias("n")).first()["n"] or 0
    # The host and its parent domains, as far as any rule's host has parts.
    domains = F.expr(f"""transform(sequence(1, least(size(split(host, '[.]')), {deepest})),
        n -> substring_index(host, '.', -n))""")
    fits = urls.select("url", "path", F.explode(domains).alias("rule_host")).join(
        broadcast_if_small(rules), "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    return fits.groupBy("url").agg(F.min(F.struct((-F.length(rule)).alias("less"), rule.alias("rule"), "verdict"))
                                   .alias("best")).select("url", "best.rule", "best.verdict")


def with_tokens(urls: DataFrame) -> DataFrame:
    """Add ``tokens``: the distinct names in host, path and parameters, each marked by its place; no numbers."""
    return urls.withColumn("tokens", F.expr(r"""array_distinct(concat(
        transform(filter(split(host, '[.]'), t -> t <> ''), t -> concat('host:', t)),
        transform(filter(split(lower(path), '[^\\p{L}]+'), t -> t <> ''), t -> concat('path:', t)),
        transform(regexp_extract_all(url, '[?&]([^=&#]+)', 1), t -> concat('query:', t))))"""))


def learn_rules(judged: DataFrame, min_support: float = 0.005, min_confidence: float = 0.8) -> DataFrame:
    """(items, posted, verdict, confidence, support): token combinations that tell the verdict.

    ``judged`` has (tokens, verdict).  ``posted`` is the rarest of a rule's tokens.
    """
    verdict = F.concat(F.lit("verdict:"), "verdict")
    baskets = judged.select(F.concat("tokens", F.array(verdict)).alias("items"))
    if baskets.isEmpty():
        return judged.sparkSession.createDataFrame([], LEARNT)
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("items"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
        "confidence", "support").checkpoint()
    shorter = rules.select(F.col("items").alias("fewer"), "verdict", F.col("confidence").alias("sure"))
    needless = rules.select("items", "verdict", "confidence", F.explode("items").alias("token")).select(
        "items", "verdict", "confidence", F.array_remove("items", F.col("token")).alias("fewer")).join(
        shorter, ["fewer", "verdict"]).where("sure >= confidence")
    rules = rules.join(needless, ["items", "verdict"], "left_anti")
    single = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    return rules.select("*", F.explode("items").alias("token")).join(single, "token").groupBy(
        "items", "verdict", "confidence", "support").agg(F.min(F.struct("freq", "token")).alias("rarest")).select(
        "items", F.col("rarest.token").alias("posted"), "verdict", "confidence", "support").checkpoint()


def apply_learnt_rules(urls: DataFrame, learnt: DataFrame) -> DataFrame:
    """(url, learnt_verdict) by the surest rule whose tokens a URL has; ``urls`` has (url, tokens)."""
    found = urls.select("url", "tokens", F.explode("tokens").alias("posted")).join(
        broadcast_if_small(learnt), "posted").where(F.size(F.array_except("items", "tokens")) == 0)
    best = F.min(F.struct((-F.col("confidence")).alias("c"), (-F.col("support")).alias("s"), "items", "verdict"))
    return found.groupBy("url").agg(best.alias("best")).select("url", F.col("best.verdict").alias("learnt_verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, min_support: float = 0.005,
               min_confidence: float = 0.8) -> DataFrame:
    """(url, host, path, rule, verdict) of each distinct URL; ``rule`` is null where the list has none."""
    urls = with_tokens(split_urls(pages)).checkpoint()
    listed = apply_site_rules(urls, rules).checkpoint()
    learnt = learn_rules(urls.join(listed, "url").select("tokens", "verdict"), min_support, min_confidence)
    rest = apply_learnt_rules(urls.join(listed, "url", "left_anti"), learnt)
    return urls.join(listed, "url", "left").join(rest, "url", "left").select(
        "url", "host", "path", "rule", F.coalesce("verdict", "learnt_verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
