"""URL filter: host rules first, then two character language models.

URLs that a rule decides train one Markov model of accepted and one of rejected
URLs.  Both interpolate contexts of growing length.  Every other URL is judged
by the mean difference of its characters' log-probabilities, against a
threshold set on decided URLs that the models haven't seen.  All steps are
DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.session import ensure_checkpoint_dir

#: Verdict, host, path: a rule covers the host, its subdomains and all paths that begin with its own.
Rule = tuple[str, str, str]

ORDER = 4
#: Characters' worth of trust in the shorter context when a longer one is estimated.
SMOOTHING = 2.0
ALPHABET = 256
CALIBRATION_FOLD = 5
BOUNDARY = "\u0001"


def host_of(url: Column) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host to the first ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column, result) -> Column:
    """`result` of the longest rule that fits, null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
        found = F.when(fits, F.lit(result(rule))).otherwise(found)
    return found.cast("string")


def grams(texts: DataFrame) -> DataFrame:
    """A row for each character of `text` and its end, with the characters before it."""
    characters = F.concat(F.array(*[F.lit(BOUNDARY)] * (ORDER - 1)), F.split("text", ""), F.array(F.lit(BOUNDARY)))
    return (texts.withColumn("characters", characters)
            .withColumn("at", F.explode(F.expr(f"sequence(1, size(characters) - {ORDER - 1})")))
            .withColumn("gram", F.array_join(F.slice("characters", F.col("at"), ORDER), ""))
            .drop("characters", "at"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio): log-probability of each gram's last character if accepted, less that if rejected.

    `counts` has each gram with its number in accepted and in rejected texts.
    """
    lower = None
    for length in range(1, ORDER + 1):
        own = (counts.groupBy(F.expr(f"right(gram, {length})").alias("gram"))
               .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
               .withColumn("context", F.expr(f"left(gram, {length - 1})")))
        contexts = own.groupBy("context").agg(F.sum("accepted").alias("all_accepted"), F.sum("rejected").alias("all_rejected"))
        own = own.join(contexts, "context")
        if lower is None:
            own = own.withColumns({"p_accepted": F.lit(1 / ALPHABET), "p_rejected": F.lit(1 / ALPHABET)})
        else:
            own = own.withColumn("shorter", F.expr(f"right(gram, {length - 1})")).join(lower, "shorter")
        lower = own.select(F.col("gram").alias("shorter"), *[
            ((F.col(k) + SMOOTHING * F.col(f"p_{k}")) / (F.col(f"all_{k}") + SMOOTHING)).alias(f"p_{k}")
            for k in ("accepted", "rejected")])
    return lower.select(F.col("shorter").alias("gram"), F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def with_url_verdict(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and score to each row.

    The score is the models' mean log-ratio per character, lower for URLs that
    look rejected.  Without decided URLs of both kinds, all others are allowed.
    The models read the whole URL.  Null and odd URLs have an empty host and path
    and are judged like any other text.  New columns replace old ones of the same name.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    named = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    named = named.withColumns({
        "rule": matching_rule(rules, F.col("host"), F.col("path"), lambda r: r[1] + r[2]),
        "_decided": matching_rule(rules, F.col("host"), F.col("path"), lambda r: r[0]),
        "_text": F.coalesce(F.col(url).cast("string"), F.lit(""))})
    texts = named.groupBy(F.col("_text").alias("text")).agg(F.max("_decided").alias("decided"))
    held_back = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLD)) == 0
    trains = F.when(held_back, None).otherwise(F.col("decided"))
    each = grams(texts)
    counts = each.groupBy("gram").agg(*[F.count(F.when(trains == verdict, 1)).alias(name)
                                        for verdict, name in (("allow", "accepted"), ("block", "rejected"))])
    scores = (each.join(log_ratios(counts), "gram").groupBy("text")
              .agg(F.avg("ratio").alias("score"), F.first("decided").alias("decided")).checkpoint())
    low, high = scores.where(held_back).agg(
        F.expr("percentile_approx(score, 0.05) filter (where decided = 'allow')"),
        F.expr("percentile_approx(score, 0.95) filter (where decided = 'block')")).first()
    threshold = -float("inf") if low is None or high is None else (low + high) / 2
    judged = named.drop("score").join(scores.select(F.col("text").alias("_text"), "score"), "_text", "left")
    model = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("_decided", model)).drop("_text", "_decided")
