"""URL filter: listed rules first, mined token rules for everything else.

FP-growth finds combinations of tokens that bad URLs share. Those that nearly
always come with a bad label, and have no shorter rule inside them, are looked
up through an inverted index on their rarest token.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sonora.session import materialize

#: (host, path, verdict): applies to the host and all its subdomains, below the path.
LISTED_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: A URL with one of these words is labelled bad for the mining.
SEED_TERMS = ("adult", "bets", "casino", "pills", "spam", "ads")
MIN_CONFIDENCE = 0.9
#: A rule needs this many bad URLs, however many URLs are labelled.
MIN_URLS = 4

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Host in lower case; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path, of two letters or more."""
    words = F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: F.length(w) > 1)))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``."""
    found = F
    for name, below, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(below)
        found = found.when(fits, F.struct(F.lit(name + below).alias("rule"), F.lit(verdict).alias("verdict")))
    return found.otherwise(F.lit(None)) if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Token combinations that mark bad URLs: ``tokens`` and ``anchor``, the
    rarest token of each.

    ``labelled`` has ``tokens`` (array of distinct words) and ``bad``
    (boolean). A rule's tokens are in MIN_URLS bad URLs or more, and the share
    MIN_CONFIDENCE of all labelled URLs with these tokens is bad. Tokens that
    are rules by themselves take no part in the search for combinations, which
    only bad URLs enter; good URLs are counted for the combinations found.
    Tokens that stand in the same bad URLs are one item of the search, so a
    long URL that comes with small changes does not give every combination of
    its words.
    """
    sets = materialize(labelled.groupBy("tokens").agg(F.count_if(~F.col("bad")).alias("good"), F.count_if("bad").alias("bad")), "labelled")
    marks = F.col("bad") / (F.col("bad") + F.col("good")) >= MIN_CONFIDENCE
    counted = sets.select(F.explode("tokens").alias("token"), "good", "bad").groupBy("token").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    counted = materialize(counted.filter(F.col("bad") >= MIN_URLS).withColumn("alone", marks), "tokens")
    single = counted.filter("alone").select(F.array("token").alias("tokens"), F.col("token").alias("anchor"))

    shared = materialize(
        sets.filter("bad > 0").select("tokens", "bad", F.explode("tokens").alias("token"))
        .join(counted.filter("not alone").select("token"), "token"),
        "shared",
    )
    # Equal sums of hashes and equal counts: the same URLs.
    url_hash = F.xxhash64("tokens").cast("decimal(38,0)")
    together = shared.groupBy("token").agg(F.sum(url_hash).alias("urls"), F.count("*").alias("n"))
    items = materialize(together.groupBy("urls", "n").agg(F.array_sort(F.collect_list("token")).alias("item")), "items")
    of_token = items.select("item", F.explode("item").alias("token"))
    shared = shared.join(of_token, "token").groupBy("tokens", "bad").agg(F.collect_set(F.col("item")[0]).alias("items"))
    shared = materialize(shared.select("items", F.explode(F.sequence(F.lit(1), "bad"))).select("items"), "shared")
    # Half a URL less, as the share is multiplied out again and rounded up.
    support = min(1.0, (MIN_URLS - 0.5) / max(shared.count(), 1))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(shared).freqItemsets
    found = (
        found.select("items", F.col("freq").alias("bad"), F.explode("items").alias("first"))
        .join(items.select(F.col("item")[0].alias("first"), "item"), "first")
        .groupBy("items", "bad").agg(F.array_sort(F.flatten(F.collect_list("item"))).alias("tokens"))
        .filter(F.size("tokens") > 1)
    )
    combined = (
        found.select("tokens", "bad", F.explode("tokens").alias("token"))
        .join(counted.select("token", (F.col("good") + F.col("bad")).alias("seen")), "token")
        .groupBy("tokens", "bad")
        .agg(F.min_by("token", F.struct("seen", "token")).alias("anchor"))
    )
    combined = materialize(combined.filter(F.col("bad") >= MIN_URLS), "combined")
    good = _holding(sets.filter("good > 0").select("tokens", "good"), combined).groupBy(F.col("rule_tokens").alias("tokens")).agg(F.sum("good").alias("good"))
    combined = combined.join(good, "tokens", "left").fillna(0, ["good"]).filter(marks).select("tokens", "anchor")
    combined = materialize(combined, "rules")
    return single.unionByName(combined.join(_containing(combined.select("tokens"), combined, proper=True), "tokens", "left_anti"))


def _holding(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``sets``, each with every rule (``rule_tokens``) of which its
    ``tokens`` hold all tokens."""
    index = rules.select(F.col("anchor").alias("token"), F.col("tokens").alias("rule_tokens"))
    return sets.withColumn("token", F.explode("tokens")).join(index, "token").filter(F.size(F.array_except("rule_tokens", "tokens")) == 0).drop("token")


def _containing(sets: DataFrame, rules: DataFrame, proper: bool = False) -> DataFrame:
    """The ``tokens`` of ``sets`` that hold all tokens of some rule."""
    held = _holding(sets.select("tokens"), rules)
    if proper:
        held = held.filter(F.size("rule_tokens") < F.size("tokens"))
    return held.select("tokens").distinct()


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str, str]] = LISTED_RULES,
    url_col: str = "url",
) -> DataFrame:
    """``row`` (the columns of ``pages`` as a struct), ``host``, ``path``,
    ``rule`` and ``verdict`` of every page.

    ``labelled`` has ``url`` and ``bad`` (boolean). A URL without a listed
    rule is blocked if it holds all tokens of a mined rule, else allowed. Null
    URLs and URLs without ``://`` have an empty host and path and are allowed.
    Repeated URLs are matched once, by their set of tokens.
    """
    parts = lambda url: (url_host(url), url_path(url))
    mined = mine_rules(labelled.select(url_tokens(*parts(F.col("url"))).alias("tokens"), "bad"))
    judged = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
    )
    host, path = F.col("host"), F.col("path")
    judged = judged.withColumns({"listed": listed_rule(host, path, rules), "tokens": url_tokens(host, path)})
    # Written first, so that both sides of the join come straight from a shuffle
    # and a set of tokens that very many URLs share can be split over tasks.
    blocked = materialize(_containing(judged.select("tokens").distinct(), mined).withColumn("mined", F.lit(True)), "blocked")
    return judged.join(blocked, "tokens", "left").select(
        "row",
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", F.when(F.col("mined"), "block").otherwise("allow")).alias("verdict"),
    )


def labelled_urls(pages: DataFrame, labels: DataFrame, url_col: str = "url") -> DataFrame:
    """URLs with a label: bad if the document that the URL's last number names
    is labelled toxic, or if the URL has a seed term; good if the document is
    labelled and neither holds."""
    toxic = labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    urls = pages.select(
        F.col(url_col).alias("url"),
        F.try_to_number(F.regexp_extract(url_path(F.col(url_col)), r"(\d{1,18})[^\d]*$", 1), F.lit("9" * 18)).cast("long").alias("doc_id"),
    )
    seeded = F.arrays_overlap(url_tokens(url_host(F.col("url")), F.lit("")), F.array(*map(F.lit, SEED_TERMS)))
    bad = F.coalesce(seeded, F.lit(False)) | F.coalesce("toxic", F.lit(False))
    return urls.join(toxic, "doc_id", "left").filter(bad | F.col("toxic").isNotNull()).select("url", bad.alias("bad"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_urls(pages, labelled_urls(pages, labels)).select("row.page_id", "host", "path", "rule", "verdict")
