"""Personal data in texts: fixed patterns, and further identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern and check.
They seed a search for identifiers written in other ways: the words before a seed are a
context, and what may be an identifier after the same words is a candidate: digits in groups, tokens
with digits, and addresses without a full domain or with their signs spelled out.  Contexts and
values form a graph that Spark scores in rounds.  A context counts for a kind as far as the values
after it are known to be of that kind; the values after a good context become known, and
support further contexts, until a round finds none.  Contexts need several distinct known values and a
high score, so ordinary words before a number stay out.

Everything is a DataFrame expression.  Java's matcher recurses for each repeat of a group, so the
patterns repeat single character classes only, or groups a bounded number of times; they match
what the plain forms in the comments match, on texts of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import documents, saved, text_of

LOCAL, DOMAIN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{DOMAIN}++\.{DOMAIN}[A-Za-z0-9.-]*?(?=\.(?!{DOMAIN})|[^A-Za-z0-9.-]|\z)",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with 16 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this cannot hold the kind; looking for it is much cheaper.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = tuple(PATTERNS)
SMALL_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(\.|$)){4}$"
AT = r"(?:\x20?@\x20?|\x20?[\[({]\x20?(?i:at)\x20?[\])}]\x20?|\x20(?i:at)\x20)"
DOT = r"(?:\.|\x20?[\[({]\x20?(?i:dot)\x20?[\])}]\x20?|\x20(?i:dot)\x20)"
#: What may be an identifier in another form, by the first that fits.
CANDIDATES = (
    # jane.doe at example.org, jane dot doe [at] example [dot] org; in "me at jane.doe at example.org" not from "me"
    rf"{LOCAL}++(?:\x20(?i:dot)\x20{LOCAL}++){{0,3}}+{AT}(?![0-9.]++(?![A-Za-z-])){DOMAIN}++(?:{DOT}{DOMAIN}++){{1,5}}+(?!{AT})",
    # jane.doe@intranet
    rf"{LOCAL}++@{DOMAIN}++",
    # 020 7946 0958, (017) 555-7713: six digits or more
    r"[(+]{0,2}+(?=(?:[\x20()./-]{0,3}[0-9]){6})[0-9][0-9\x20()./-]*[0-9](?![A-Za-z0-9_@])",
    # other tokens of six characters or more that hold a digit
    r"(?=[A-Za-z._@+-]*+[0-9])[A-Za-z0-9._@+-]{5,}[A-Za-z0-9]",
)
CANDIDATE = rf"(?<![A-Za-z0-9._%@+-])(?:{'|'.join(CANDIDATES)})"
#: Stands for each character of a match where candidates are looked for.
TAKEN = "|"
CONTEXT = r"(\S+\s+\S*)$"
CONTEXT_CHARS = 40
LEAST_SEEDS, LEAST_SCORE = 5, 0.8
FOUND = "array<struct<start: bigint, end: bigint, value: string, before: string>>"


def _matches(text: Column, pattern: str) -> Column:
    """Matches in order with start, end (exclusive, in characters) and the text just before.

    Splitting by the pattern gives the stretches between the matches, so summed lengths give the places.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(FOUND).alias("found"))

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["between"])
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        match = F.struct(
            begin.alias("start"), end.alias("end"), part["value"].alias("value"), F.right(part["between"], F.lit(CONTEXT_CHARS)).alias("before")
        )
        more = F.when(part["value"].isNotNull(), F.array(match)).otherwise(F.array().cast(FOUND))
        return F.struct(end.alias("at"), F.concat(done["found"], more).cast(FOUND).alias("found"))

    return F.aggregate(parts, start, add, lambda done: done["found"])


def _luhn(digits: Column) -> Column:
    """True if the check digit of a card number is right."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        d = backwards.substr(i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    """True if a match of the kind's pattern passes its check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(SMALL_PARTS),
        "card": _luhn(digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _valid(kind: str) -> Column:
    """The matches of a kind that pass its check."""
    return F.filter(kind, lambda match: _passes(kind, match["value"]))


def _without(text: Column, kind: str) -> Column:
    """The text with the valid matches of a kind covered, so that a number next to one is seen by itself."""
    pattern = PATTERNS[kind]
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def cover(part: Column) -> Column:
        value = F.coalesce(part["value"], F.lit(""))
        covered = F.repeat(F.lit(TAKEN), F.length(value))
        return F.concat(part["between"], F.when((value != "") & _passes(kind, value), covered).otherwise(value))

    return F.array_join(F.transform(parts, cover), "")


def _of_kind(kind: str) -> Column:
    """The matches of a kind, each with its kind."""
    return F.transform(kind, lambda match: match.withField("kind", F.lit(kind)))


def pattern_matches(docs: DataFrame) -> DataFrame:
    """Per row its doc_id, one array of matches per kind, and ``others``: what else may be an identifier."""
    text = F.col("text")
    none = F.array().cast(FOUND)
    read = docs.select("doc_id", text_of().alias("text"))
    has_digit = text.rlike("[0-9]")
    columns = {}
    for kind, pattern in PATTERNS.items():
        possible = has_digit if kind != "email" else F.lit(True)
        if NEEDS[kind]:
            possible = text.contains(NEEDS[kind]) & possible
        columns[kind] = F.when(possible, _matches(text, pattern)).otherwise(none)
    found = read.select("doc_id", "text", *[c.alias(k) for k, c in columns.items()])
    found = found.select("doc_id", "text", *[_valid(k).alias(k) for k in KINDS])
    for kind in KINDS:
        found = found.withColumn("text", F.when(F.size(kind) > 0, _without(text, kind)).otherwise(text))
    return found.select("doc_id", *KINDS, _matches(text, CANDIDATE).alias("others"))


def _context(before: Column) -> Column:
    return F.regexp_extract(F.lower(before), CONTEXT, 1)


def _may_be(kind: Column, value: Column) -> Column:
    """False for a number as an e-mail address, and for an address as anything else."""
    return F.when(kind == "email", value.rlike("[A-Za-z]")).otherwise(~value.rlike(f"@|{AT}"))


def good_contexts(seeds: DataFrame, others: DataFrame) -> DataFrame:
    """Contexts that announce a kind: rows (context, kind, score) from (context, value, kind) and (context, value).

    A context's score is the share of its distinct values that are known to be of the kind, a value's
    score the best of its contexts; seeds keep 1.  Each round counts the values found so far, so a context
    without any seed can come to qualify.  A context keeps the score it qualified with.
    """
    seeds = saved(seeds.distinct(), "seeds")
    edges = seeds.select("context", "value").unionAll(others.select("context", "value")).where("context <> ''").distinct()
    edges = saved(edges, "context-values")
    sizes = saved(edges.groupBy("context").agg(F.count("*").alias("values")).where(F.col("values") >= LEAST_SEEDS), "context-sizes")
    known = seeds.select("value", "kind").distinct().withColumn("score", F.lit(1.0))
    good = edges.sparkSession.createDataFrame([], "context string, kind string, score double")
    while True:
        support = edges.join(known, "value").groupBy("context", "kind").agg(F.count("*").alias("known"), F.sum("score").alias("support"))
        scored = sizes.join(support.where(F.col("known") >= LEAST_SEEDS), "context").withColumn("score", F.col("support") / F.col("values"))
        new = scored.where(F.col("score") >= LEAST_SCORE).join(good, ["context", "kind"], "left_anti")
        new = saved(new.select("context", "kind", "score"), "new-contexts")
        if new.isEmpty():
            return good.groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
        good = saved(good.unionAll(new), "good-contexts")
        reached = edges.join(new, "context").where(_may_be(F.col("kind"), F.col("value"))).select("value", "kind", "score")
        known = known.unionAll(reached).groupBy("value", "kind").agg(F.max("score").alias("score"))
        known = saved(known, "known-values")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the matches of each kind, and ``extra``, spans found by context.

    ``extra`` holds kind, start and end; such spans never overlap a match.  A missing text has none.  Rows
    that repeat an id share their extra spans.
    """
    found = saved(pattern_matches(docs), "personal-data")
    matches = F.concat(*[_of_kind(k) for k in KINDS])
    seeds = found.select(F.explode(matches).alias("m")).select(_context(F.col("m.before")).alias("context"), "m.value", "m.kind")
    taken = F.concat(*KINDS)
    free = F.filter("others", lambda o: ~F.exists(taken, lambda m: (m["start"] < o["end"]) & (o["start"] < m["end"])))
    others = found.where(F.size("others") > 0).select("doc_id", F.explode(free).alias("o"))
    others = saved(others.select("doc_id", _context(F.col("o.before")).alias("context"), "o.value", "o.start", "o.end"), "other-tokens")
    extra = others.join(good_contexts(seeds, others), "context").where(_may_be(F.col("kind"), F.col("value"))).groupBy("doc_id")
    extra = extra.agg(F.collect_set(F.struct("kind", "start", "end")).alias("extra"))
    return found.drop("others").join(extra, "doc_id", "left")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the pattern matches, and all spans as text."""
    places = lambda spans, kind: F.transform(spans, lambda m: F.concat_ws(":", F.lit(kind), m["start"], m["end"]))
    extra = F.coalesce("extra", F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>"))

    def with_extra(kind: str) -> Column:
        more = F.transform(F.filter(extra, lambda e: e["kind"] == kind), lambda e: F.struct(e["start"], e["end"]))
        plain = F.transform(kind, lambda m: F.struct(m["start"], m["end"]))
        both = F.array_sort(F.concat(plain, more).cast("array<struct<start: bigint, end: bigint>>"))
        return places(both, kind)

    return personal_data(documents(spark, root)).select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.array_join(F.concat(*[places(F.col(k), k) for k in KINDS]), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(*[with_extra(k) for k in KINDS]), ",").alias("spans"),
    )
