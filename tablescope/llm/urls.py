"""Filtering URLs by rules and, where no rule fits, by how they are spelled.

URLs that rules allow and block train one character model each.  A model is a
variable-order Markov chain: the chance of a character after the longest
context seen is smoothed with its chance after shorter ones.  Other URLs are
judged by the difference of the two log-likelihoods per character, against a
threshold set on labelled URLs that the models haven't seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.stage import materialize
from tablescope.sources.tables import read_table

#: ``(verdict, host/path)``: a rule holds for its host and all subdomains, where the path begins with the rule's.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Characters of the longest context.
ORDER = 4
#: One labelled URL in this many sets the threshold instead of training the models.
HELD_OUT = 5
#: Steps of the threshold in a unit of log-likelihood per character.
_STEPS = 200
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_START, _STOP = "\x02", "\x03"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, the first of equally long ones; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):  # the last that fits wins
        name, slash, start = rule.partition("/")
        name = name.translate(str.maketrans(_CAPITALS, _SMALL))
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(urls: DataFrame, order: int) -> DataFrame:
    """Every character of a URL with the ``order`` characters before it, as ``gram``."""
    padded = F.split(F.concat(F.lit(_START * order), "host", "path", F.lit(_STOP)), "")
    at = F.sequence(F.lit(1), F.size("c") - order)
    return urls.withColumn("c", padded).withColumn(
        "gram", F.explode(F.transform(at, lambda i: F.array_join(F.slice("c", i, order + 1), "")))).drop("c")


def likelihood_ratios(grams: DataFrame, order: int) -> DataFrame:
    """``(gram, ratio)``: log of a gram's last character's chance among allowed URLs over that among blocked ones.

    ``grams`` counts every gram in allowed URLs, ``a``, and blocked ones, ``b``.
    A context seen ``n`` times with ``t`` different followers gives the shorter
    context the weight ``t / (n + t)``.
    """
    model = None
    for k in range(order + 1):
        suffix = F.expr(f"right(gram, {k + 1})")
        seen = grams.groupBy(suffix.alias("s")).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        seen = seen.withColumn("context", F.expr(f"left(s, {k})"))
        after = seen.groupBy("context").agg(*[
            x for c in "ab" for x in (F.sum(c).alias(f"n{c}"), F.count(F.when(F.col(c) > 0, 1)).alias(f"t{c}"))])
        both = seen.join(after, "context")
        if model is None:
            both = both.withColumns({"pa": F.lit(1 / 256), "pb": F.lit(1 / 256)})
        else:
            both = both.withColumn("shorter", F.expr(f"right(s, {k})")).join(model, "shorter")
        chance = lambda c: F.when(
            F.col(f"n{c}") > 0, (F.col(c) + F.col(f"t{c}") * F.col(f"p{c}")) / (F.col(f"n{c}") + F.col(f"t{c}"))).otherwise(F.col(f"p{c}"))
        model = both.select(F.col("s").alias("shorter"), chance("a").alias("pa"), chance("b").alias("pb"))
    return model.select(F.col("shorter").alias("gram"), F.log(F.col("pa") / F.col("pb")).alias("ratio"))


def threshold(scores: DataFrame) -> float:
    """The score from which URLs are allowed, so that the shares of wrongly judged ``a`` and ``b`` sum up to least.

    Zero, where either kind is missing.
    """
    bins = sorted(scores.groupBy(F.floor(F.col("score") * _STEPS).alias("bin")).agg(F.sum("a").alias("a"), F.sum("b").alias("b")).collect())
    all_a, all_b = sum(r.a for r in bins), sum(r.b for r in bins)
    if not all_a or not all_b:
        return 0.0
    best, at, lost, kept, last = 1.0, bins[0].bin, 0, all_b, bins[0].bin
    for r in bins:
        if lost / all_a + kept / all_b < best:  # halfway between the scores on both sides
            best, at = lost / all_a + kept / all_b, (last + 1 + r.bin) / 2
        lost, kept, last = lost + r.a, kept - r.b, r.bin
    return at / _STEPS


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url", order: int = ORDER) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides (or null) and the ``verdict``: allow or block.

    Null URLs and URLs without ``://`` have an empty host and path and are
    judged by the models, as an empty text.  Columns of these names are replaced.
    """
    placed = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    places = placed.groupBy("host", "path").count().withColumn("r", fitting_rule(F.col("host"), F.col("path"), rules))
    places = materialize(places.select("host", "path", "r.*", F.monotonically_increasing_id().alias("id")), "urls")
    held = F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0
    is_a, is_b = (F.coalesce(F.col("verdict") == v, F.lit(False)).cast("long") for v in ("allow", "block"))
    spelled = _grams(places.withColumns({"a": F.when(held, 0).otherwise(is_a), "b": F.when(held, 0).otherwise(is_b)}), order)
    counted = materialize(spelled.groupBy("gram").agg(F.sum("a").alias("a"), F.sum("b").alias("b")), "grams")
    ratios = likelihood_ratios(counted, order)
    scored = _grams(places.select("id", "host", "path"), order).select("id", "gram").join(ratios, "gram").groupBy("id").agg(F.avg("ratio").alias("score"))
    scored = materialize(places.join(scored, "id"), "scores")
    least = threshold(scored.filter(held).select("score", is_a.alias("a"), is_b.alias("b")))
    by_model = F.when(F.col("score") >= least, "allow").otherwise("block")
    decided = scored.select("host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")
    kept = placed.drop("rule", "verdict", "score")
    return kept.join(decided, ["host", "path"]).select(*[F.col(f"`{c}`") for c in kept.columns], "rule", "verdict", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge(read_table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
