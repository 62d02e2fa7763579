"""URL filter: rules for hosts and paths, and for all other URLs two character language models.

The URLs that the rules accept and those that they reject train one variable-order Markov
model each: the chance of a character after up to four others, where longer contexts are
smoothed with shorter ones.  A URL's score is the difference of its log-likelihoods under the
two, per character.  The cutoff is calibrated on a fifth of the judged URLs, which the models
don't see, so that few accepted URLs would fall below it.

The score is a sum over all substrings of a URL of up to five characters.  Each contributes
what knowing it changes against knowing only the shorter ones, so that scoring is one join
and one sum.  Only DataFrame expressions are used, and counts cover all judged URLs.

Results by case: a null URL or one without ``://`` has empty host and path and is judged by
the models like any other text, as an empty one: allowed; long URLs count whole; repeated
rows get equal verdicts; if the rules accept or reject no URL at all, the rest is allowed;
an empty table gives an empty table.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import sized, stored

ORDER = 5  # characters in the longest substring
SMOOTHING = 4.0  # how many observations the shorter context counts for
CHARACTERS = 256.0  # assumed size of the alphabet
END = "\u0003"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty without ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.net/en/``, that fits the host or a parent domain and the path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _substrings(urls: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and every substring (gram) of ``shape`` and its end mark, by place and length."""
    signs = urls.select(*keep, F.split(F.concat("shape", F.lit(END)), "").alias("_signs")).select(
        *keep, F.filter("_signs", lambda x: x != "").alias("_signs"))
    grams = F.expr(f"""flatten(transform(sequence(1, size(_signs)), i -> transform(
        sequence(1, least({ORDER}, size(_signs) - i + 1)), k -> array_join(slice(_signs, i, k), ''))))""")
    return signs.select(*keep, F.explode(grams).alias("gram"))


def train(judged: DataFrame) -> tuple[DataFrame, float]:
    """gram, value: what each substring adds to a URL's score; and what each character adds besides.

    ``judged`` has shape, n (URLs of that shape) and accepted (boolean).
    """
    counts = stored(_substrings(judged, "accepted", "n").groupBy("gram").agg(
        *[F.coalesce(F.sum(F.when(F.col("accepted") == x, F.col("n"))), F.lit(0)).alias(name) for x, name in ((True, "a"), (False, "r"))]))
    total = counts.where(F.length("gram") == 1).agg(F.coalesce(F.sum("a"), F.lit(0)), F.coalesce(F.sum("r"), F.lit(0))).first()
    ratio = lambda a, r: F.log(a) - F.log(r)
    levels = []
    for k in range(1, ORDER + 1):
        level = counts.where(F.length("gram") == k)
        if k == 1:
            level = level.select("gram", "a", "r", *[(F.lit(0.0) + t).alias(f"c{x}") for x, t in zip("ar", total)],
                                 *[F.lit(1 / CHARACTERS).alias(f"s{x}") for x in "ar"])
        else:
            below = levels[-1]
            # Every substring but those at the very end is followed by a character, so its count is that of the context.
            level = level.withColumns({"context": F.expr(f"substring(gram, 1, {k - 1})"), "shorter": F.expr("substring(gram, 2)")}).join(
                below.select(F.col("gram").alias("context"), F.col("a").cast("double").alias("ca"), F.col("r").cast("double").alias("cr")),
                "context").join(below.select(F.col("gram").alias("shorter"), F.col("pa").alias("sa"), F.col("pr").alias("sr")), "shorter")
        p = {f"p{x}": (F.col(x) + SMOOTHING * F.col(f"s{x}")) / (F.col(f"c{x}") + SMOOTHING) for x in "ar"}
        unseen = {f"u{x}": SMOOTHING * F.col(f"s{x}") / (F.col(f"c{x}") + SMOOTHING) for x in "ar"}
        levels.append(stored(level.withColumns(p | unseen).select(
            "gram", "a", "r", "pa", "pr", (ratio(F.col("pa"), F.col("pr")) - ratio(F.col("ua"), F.col("ur"))).alias("value"))))
    # A substring is also the context of the character after it, which discounts the shorter contexts.
    context = F.log(F.col("r") + SMOOTHING) - F.log(F.col("a") + SMOOTHING)
    model = levels[-1].select("gram", "value")
    for level in levels[:-1]:
        follows = F.when(F.col("gram").endswith(END), 0.0).otherwise(context)
        model = model.unionByName(level.select("gram", (F.col("value") + follows).alias("value")))
    return model, math.log(total[1] + SMOOTHING) - math.log(total[0] + SMOOTHING)


def scores(urls: DataFrame, model: DataFrame, per_character: float) -> DataFrame:
    """shape, score: difference of the log-likelihoods per character, for different shapes."""
    found = _substrings(urls, "shape").join(sized(stored(model)), "gram").groupBy("shape").agg(F.sum("value").alias("value"))
    return found.select("shape", (F.col("value") / (F.length("shape") + 1) + per_character).alias("score"))


def judge_urls(pages: DataFrame, rules: dict[str, str], false_rejections: float = 0.02) -> DataFrame:
    """``pages`` (url, any others) with host, path, rule (or null), score and verdict (allow or block).

    ``rules`` maps a host and path to its verdict.  Input columns of the result's names give way.
    """
    host, path = url_parts(F.col("url"))
    results = ("host", "path", "rule", "score", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in results]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    # Numbers rarely tell sites apart: all digits look the same to the models.
    parts = stored(parts.withColumn("_shape", F.regexp_replace(F.concat("host", "path"), "[0-9]", "0")))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    shapes = stored(parts.groupBy(F.col("_shape").alias("shape"), (verdict == "allow").alias("accepted")).agg(F.count(F.lit(1)).alias("n")))
    judged = shapes.where("accepted IS NOT NULL").withColumn("_held", F.abs(F.xxhash64("shape")) % 5 == 0)
    sides = {r["accepted"] for r in judged.where(~F.col("_held")).select("accepted").distinct().collect()}
    if len(sides) < 2:
        return parts.select(*kept, "host", "path", "rule", F.lit(0.0).alias("score"), F.coalesce(verdict, F.lit("allow")).alias("verdict"))
    model, per_character = train(judged.where(~F.col("_held")))
    scored = stored(scores(shapes.select("shape").distinct(), model, per_character))
    held = judged.where("_held AND accepted").join(scored, "shape")
    cutoff = held.agg(F.percentile_approx("score", false_rejections, 10_000)).first()[0]
    cutoff = min(cutoff, 0.0) if cutoff is not None else 0.0
    return parts.join(scored, F.col("_shape") == F.col("shape"), "left").select(
        *kept, "host", "path", "rule", "score",
        F.coalesce(verdict, F.when(F.col("score") < cutoff, "block").otherwise("allow")).alias("verdict"))
