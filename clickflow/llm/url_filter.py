"""URL filter: host and path rules, and a character language model for the rest.

Rules decide the urls they fit.  Those urls also teach two models, one of accepted and one
of rejected urls: each gives the chance of a character after the five before it,
smoothed towards shorter contexts.  A url without a rule is judged by the mean log ratio of
both chances over its characters.  The border between the verdicts is set on a fifth of the
ruled urls that the models did not see.

Everything is counted with DataFrame operations.  Characters are taken as they are, so the
model grows with the urls; it is a table like any other, joined by its stretches of characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import saved
from clickflow.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
EDGE = "\x02"
ORDER = 6
#: Weight of the shorter context's chance, in observations.
SMOOTHING = 4.0


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or block the urls of a host and its subdomains whose path starts with ``path``."""

    allow: bool
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


DEFAULT_RULES = (
    UrlRule(True, "org", "/"),
    UrlRule(False, "example.org", "/es/"),
    UrlRule(False, "example.org", "/en/1"),
    UrlRule(True, "com", "/fr/"),
    UrlRule(False, "com", "/de/"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path of ``url``; both are empty for a url without ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    parts = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", 1), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", 2)
    return pages.withColumns({"host": F.translate(parts[0], UPPER, LOWER), "path": parts[1]})


def with_rule(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest rule that fits host and path, as text, and whether it allows the url; both may be null."""
    rule, allows = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, allows = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.allow).otherwise(allows)
    return pages.withColumns({"rule": rule, "allows": allows})


def _grams(url: Column) -> Column:
    """All stretches of ORDER characters of a url, its edges marked."""
    marked = F.concat(F.lit(EDGE * (ORDER - 1)), url, F.lit(EDGE))
    return F.transform(F.sequence(F.lit(1), F.length(marked) - (ORDER - 1)), lambda i: marked.substr(i, F.lit(ORDER)))


def character_model(urls: DataFrame) -> DataFrame:
    """For each stretch of characters found in ``urls`` (url, teaches) the log ratio of its last one's chances.

    ``teaches`` is true for accepted urls, false for rejected ones, and null for others.
    """
    grams = urls.select(F.explode(_grams(F.col("url"))).alias("gram"), "teaches")
    counts = saved(
        grams.groupBy("gram").agg(F.count_if("teaches").alias("accepted"), F.count_if(~F.col("teaches")).alias("rejected")),
        "url-grams",
    )
    chances = None
    for n in range(1, ORDER + 1):
        ends = counts.groupBy(F.right("gram", F.lit(n)).alias("gram")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        # as many rows as characters follow the same context
        context = Window.partitionBy(F.left("gram", F.lit(n - 1)))
        if n == 1:
            ends = ends.withColumns({f"p_{kind}": 1.0 / F.count("*").over(context) for kind in ("accepted", "rejected")})
        else:
            ends = ends.withColumn("shorter", F.right("gram", F.lit(n - 1))).join(chances.withColumnRenamed("gram", "shorter"), "shorter")
        chance = lambda kind: (F.col(kind) + SMOOTHING * F.col(f"p_{kind}")) / (F.sum(kind).over(context) + SMOOTHING)
        chances = ends.select("gram", *[chance(kind).alias(f"p_{kind}") for kind in ("accepted", "rejected")])
    return chances.select("gram", (F.log("p_accepted") - F.log("p_rejected")).alias("ratio"))


def url_scores(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Mean log ratio of each url (url_id, url) over its characters: above 0, it reads like an accepted one."""
    grams = urls.select("url_id", F.explode(_grams(F.col("url"))).alias("gram"))
    return grams.join(model, "gram").groupBy("url_id").agg(F.avg("ratio").alias("score"))


def _border(scores: DataFrame) -> float:
    """The score as many deviations below the accepted urls' mean as above the rejected ones'."""
    a, b = F.col("allows"), ~F.col("allows")
    m = scores.agg(
        *[f(F.when(side, F.col("score"))) for side in (a, b) for f in (F.mean, F.stddev_pop)]
    ).first()
    if None in tuple(m):
        return 0.0
    spread = m[1] + m[3]
    return (m[0] * m[3] + m[2] * m[1]) / spread if spread else (m[0] + m[2]) / 2


def judged(pages: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES) -> DataFrame:
    """Add host, path, rule, verdict ("allow" or "block") and score to pages (page_id, url).

    A missing url is blocked unless a rule fits.  Without urls that rules accept and reject, the border is 0.
    """
    ruled = with_rule(with_host_and_path(pages.select("page_id", "url")), rules)
    urls = ruled.where("url is not null").groupBy("url").agg(F.first("allows").alias("allows"))
    seen = F.xxhash64("url") % 5 != 0
    urls = saved(urls.withColumns({"teaches": F.when(seen, F.col("allows")), "url_id": F.monotonically_increasing_id()}), "urls")
    model = saved(character_model(urls), "url-model")
    scores = saved(url_scores(urls, model).join(urls, "url_id"), "url-scores")
    border = _border(scores.where("allows is not null and teaches is null"))
    allow = F.coalesce("allows", F.col("score") >= border, F.lit(False))
    return ruled.join(scores.select("url", "score"), "url", "left").select(
        "page_id", "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"), "score"
    )


def url_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's url, with the rule that decided it if one did."""
    return judged(read_table(spark, root, "pages"))
