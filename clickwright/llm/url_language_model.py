"""URL filter: rules first, then character language models of good and bad URLs.

URLs that a rule decides train two variable-order Markov models, one of allowed
and one of blocked URLs.  The probability of a character after the four before
it is mixed with that after the three before it and so on (Witten-Bell
smoothing), so a context counts as much as it has been seen.  Any other URL is
judged by the difference of its log-likelihoods per character, against a limit
calibrated on URLs that the models have not seen.

Everything is DataFrame and SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwright.session import materialize

ORDER = 4  # characters of context
CLASSES = ("allow", "block")
CALIBRATION_PARTS = 5  # one part in so many decided URLs sets the limit
STEP = 0.01  # width of the bins among which the limit is chosen


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """After the first ``://`` up to a slash, question mark, hash or the end; A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule], value: str) -> Column:
    """An attribute of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def with_grams(urls: DataFrame) -> DataFrame:
    """One row per character of ``url`` and its end: the character with the ``ORDER`` before it."""
    marks = F.concat(F.array_repeat(F.lit("\x02"), ORDER), F.split("url", ""), F.array(F.lit("\x03")))
    marks = F.filter(marks, lambda c: c != "")
    return urls.withColumn("marks", marks).withColumn(
        "gram", F.explode(F.transform(F.sequence(F.lit(1), F.size("marks") - ORDER),
                                      lambda i: F.array_join(F.slice("marks", i, ORDER + 1), "")))).drop("marks")


def gram_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log-probability of the last character after the others
    among allowed URLs less that among blocked ones.

    ``grams`` has a row per distinct gram with its count in either class."""
    characters = 256.0  # the chance of a character never seen is one in so many
    odds = grams.select("gram", *CLASSES)
    known = None
    for length in range(1, ORDER + 2):
        tail = F.substring("gram", ORDER + 2 - length, length)
        counts = odds.groupBy(tail.alias("tail")).agg(*[F.sum(c).alias(c) for c in CLASSES])
        context = F.substring("tail", 1, length - 1)
        seen = counts.groupBy(context.alias("context")).agg(
            *[F.sum(c).alias(f"{c}_all") for c in CLASSES],
            *[F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_kinds") for c in CLASSES])
        level = counts.withColumn("context", context).join(seen, "context")
        if known is None:
            shorter = {c: F.lit(1 / characters) for c in CLASSES}
        else:
            level = level.withColumn("shorter", F.substring("tail", 2, length - 1)).join(known, "shorter")
            shorter = {c: F.col(f"p_{c}") for c in CLASSES}
        mixed = [F.when(F.col(f"{c}_all") > 0, (F.col(c) + F.col(f"{c}_kinds") * shorter[c]) / (F.col(f"{c}_all") + F.col(f"{c}_kinds")))
                 .otherwise(shorter[c]).alias(f"p_{c}") for c in CLASSES]
        known = level.select(F.col("tail").alias("shorter"), *mixed)
    return known.select(F.col("shorter").alias("gram"), (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) for every row of ``pages``.

    ``rule`` is the name of the longest rule that fits (null: none) and gives
    the verdict.  Other URLs are allowed if their score is at least the limit;
    a null or empty URL scores 0.  Without decided URLs of both kinds the limit
    is 0.  Equal URLs are scored once."""
    url = F.col("url")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    urls = rows.groupBy("url").agg(F.count("*").alias("copies")).where(F.length("url") > 0)
    urls = urls.withColumn("known", matching_rule(url_host(url), url_path(url), rules, "verdict"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_PARTS)) == 0
    urls = materialize(urls.withColumn("learns", F.when(~held_out, F.col("known"))), "urls")
    split = with_grams(urls)
    grams = split.groupBy("gram").agg(*[F.count(F.when(F.col("learns") == c, 1)).alias(c) for c in CLASSES])
    ratios = materialize(gram_ratios(materialize(grams, "grams")), "ratios")
    # Spark takes the exploded rows for as small as the URLs and would broadcast them.
    scores = split.select("url", "gram").hint("merge").join(ratios, "gram").groupBy("url").agg(F.avg("ratio").alias("score"))
    scores = materialize(urls.join(scores, "url"), "scores")

    limit = calibrated_limit(scores.where(held_out & F.col("known").isNotNull()))
    score = F.coalesce("score", F.lit(0.0))
    host, path = F.coalesce(url_host(url), F.lit("")), F.coalesce(url_path(url), F.lit(""))
    judged = rows.join(scores.select("url", "score"), "url", "left").select(
        "id", host.alias("host"), path.alias("path"), score.alias("score"))
    return judged.select(
        "id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules, "name").alias("rule"),
        F.coalesce(matching_rule(F.col("host"), F.col("path"), rules, "verdict"),
                   F.when(F.col("score") >= limit, "allow").otherwise("block")).alias("verdict"), "score")


def calibrated_limit(decided: DataFrame) -> float:
    """The score that best parts allowed from blocked URLs, each kind weighing the same.

    The driver receives counts of URLs by score, in steps of ``STEP``."""
    bins = decided.groupBy(F.floor(F.col("score") / STEP).alias("bin")).agg(
        *[F.sum(F.when(F.col("known") == c, F.col("copies")).otherwise(0)).alias(c) for c in CLASSES])
    bins = sorted((r["bin"], r["allow"], r["block"]) for r in bins.collect())
    good, bad = sum(b[1] for b in bins), sum(b[2] for b in bins)
    if not good or not bad:
        return 0.0
    right, best, limits = 1.0, 1.0, [bins[0][0]]
    for (number, allowed, blocked), following in zip(bins, [b[0] for b in bins[1:]] + [bins[-1][0] + 1]):
        right += blocked / bad - allowed / good
        between = (number + 1 + following) / 2  # the middle of the gap to the next score
        if right > best + 1e-12:
            best, limits = right, [between]
        elif right > best - 1e-12:
            limits.append(between)
    return STEP * (min(limits) + max(limits)) / 2
