"""URL filtering by hand-written rules and by association rules mined from them.

The given rules judge some pages outright.  Those pages serve as labelled
examples: FP-growth mines which combinations of URL tokens (domain labels,
folders, file endings, query fields) go with a verdict, and the confident ones
judge the remaining pages.  Mined rules are filed under one of their tokens, so
a page meets only rules that it can match.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import load_table, materialize

RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
DEFAULT = "allow"
LEAST_SUPPORT = 0.01
LEAST_CONFIDENCE = 0.6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule such as ``example.org/en/`` holds for the host and all its subdomains
    where the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, judged in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, folder = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + folder)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, judged).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: domain labels by their place from the right, folders, file ending, query fields."""
    labels = F.reverse(F.split(host, r"\."))
    domain = F.transform(labels, lambda label, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), label))
    folders = F.transform(F.filter(F.split(path, "/"), lambda x: x != ""), lambda x: F.concat(F.lit("path:"), x))
    ending = F.array(F.concat(F.lit("file:"), F.regexp_extract(path, r"\.(\w+)$", 1)))
    fields = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), 1), lambda x: F.concat(F.lit("field:"), x))
    return F.array_distinct(F.concat(domain, folders, ending, fields))


def known_tokens(tokens: str, named: list[str]) -> Column:
    """Those of ``tokens`` that are among ``named``, in order."""
    return F.array_sort(F.array_intersect(tokens, F.array(*map(F.lit, sorted(named))).cast("array<string>")))


def telling_tokens(labelled: DataFrame, least: int) -> list[str]:
    """Tokens of at least ``least`` rows that say something others don't.

    A token goes where all its rows hold another token that speaks at least as
    clearly for the verdict which the token itself is mostly found with.  So of tokens
    that always come together, such as the folders of one deep path, one stays.
    Without this, every subset of them would make a rule.
    """
    blocked = F.count_if(F.col("verdict") == "block")
    counts = labelled.select("verdict", F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"), blocked.alias("blocked"))
    counts = materialize(counts.where(F.col("n") >= least).withColumn("for", F.greatest("blocked", F.col("n") - F.col("blocked"))))
    frequent = [row.token for row in counts.select("token").collect()]  # each in a given share of the rows
    pairs = labelled.select(known_tokens("tokens", frequent).alias("tokens")).select(F.explode("tokens").alias("token"), "tokens")
    pairs = pairs.select("token", F.explode("tokens").alias("other")).groupBy("token", "other").agg(F.count(F.lit(1)).alias("both"))
    others = counts.select(F.col("token").alias("other"), F.col("n").alias("other_n"), F.col("blocked").alias("other_blocked"))
    implied = pairs.join(counts, "token").where((F.col("both") == F.col("n")) & (F.col("token") != F.col("other"))).join(others, "other")
    same_verdict = F.when(F.col("blocked") == F.col("for"), F.col("other_blocked")).otherwise(F.col("other_n") - F.col("other_blocked"))
    clearer = same_verdict * F.col("n") >= F.col("for") * F.col("other_n")
    first = (F.col("other_n") > F.col("n")) | (F.col("other") < F.col("token"))  # of tokens with the same rows the first stays
    needless = {row.token for row in implied.where(clearer & first).select("token").distinct().collect()}
    return [token for token in frequent if token not in needless]


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """``(tokens, verdict, confidence, support)`` of token combinations that go with a verdict.

    ``labelled`` has tokens and verdict.  Only combinations in at least the
    share ``support`` of its rows, and in two of them, count, and only of
    :func:`telling_tokens`.
    """
    rows = labelled.count()
    least = max(2, math.ceil(support * rows))
    baskets = labelled.select(F.concat(known_tokens("tokens", telling_tokens(labelled, least)), F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    # Half a row less than the least keeps rounding from raising it.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(rows, 1)), minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.element_at("consequent", 1).startswith("verdict="))
    return rules.select(F.col("antecedent").alias("tokens"), F.substring(F.element_at("consequent", 1), 9, 99).alias("verdict"), "confidence", "support")


def judge(pages: DataFrame, mined: DataFrame) -> DataFrame:
    """``pages`` (with an array column tokens) with ``mined_verdict``: that of the most confident matching rule, or null.

    Pages with the same tokens, as far as rules name them, are judged once.
    """
    mined = materialize(mined)
    named = [row[0] for row in mined.select(F.explode("tokens")).distinct().collect()]  # each in a given share of the labelled rows
    if not named:
        return pages.withColumn("mined_verdict", F.lit(None).cast("string"))
    pages = pages.withColumn("_known", known_tokens("tokens", named))
    index = mined.select(F.array_min("tokens").alias("_token"), F.col("tokens").alias("_needed"), "verdict", "confidence", "support")
    profiles = pages.select("_known").distinct()
    best = F.max(F.struct("confidence", "support", F.size("_needed").alias("size"), "verdict"))
    judged = (
        profiles.select(F.col("_known").alias("_profile"), F.explode("_known").alias("_token"))
        .join(index, "_token")
        .where(F.size(F.array_except("_needed", "_profile")) == 0)
        .groupBy("_profile")
        .agg(best.alias("_best"))
        .select("_profile", F.col("_best.verdict").alias("mined_verdict"))
    )
    return pages.join(judged, F.col("_known") == F.col("_profile"), "left").drop("_known", "_profile")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL; ``rule`` names the given rule that decided, if one did.

    Of mined rules that fit, the most confident one decides, then the best
    supported and the longest; ``block`` wins what is still a tie.  Repeated rows are judged
    alike, and long URLs cost no more than their tokens.
    """
    host, path = host_and_path(F.col("url"))
    pages = load_table(spark, root, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), RULES)
    pages = pages.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"))
    mined = mine_rules(materialize(pages.where(F.col("verdict").isNotNull()).select("tokens", "verdict")))
    return judge(pages, mined).select("page_id", "host", "path", "rule", F.coalesce("verdict", "mined_verdict", F.lit(DEFAULT)).alias("verdict"))
