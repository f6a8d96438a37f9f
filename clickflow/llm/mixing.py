"""Mixing the sources of a corpus to target shares.

A source's target is its share of all words by weight, but at most ``most_repeats``
times what it holds; what a full source cannot take goes to the others by weight.  The
target over the source's own words is its repetition rate.  Each document is taken
floor(rate) times, and once more with a probability equal to the rate's fraction, drawn
from a hash of its id.  So no document has to be seen together with another, and a run
repeats exactly.  Several hash seeds are tried at once, and each source keeps the one
whose words come nearest its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import NOT_SPACE, documents, fresh_name, saved

SEEDS = 32
#: Sources up to this number are sent to every task; beyond it, Spark joins by source.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"{NOT_SPACE}+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Per source its size and target words, from rows (source, size).

    Sources in code-point order, a missing source last, take ``weights`` in turn.  A
    common level is sought at which every source gets weight times level, or its cap if that
    is less, and the sum is all words: with sources ordered by cap over weight, it is
    the first level that the next source's cap does not undercut.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "place")
    upto, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turns = F.array(*[F.lit(float(w)) for w in weights])
    return (
        per_source.withColumn("place", F.row_number().over(order) - 1)
        .withColumn("weight", F.get(turns, (F.col("place") % len(weights)).cast("int")))
        .withColumn("cap", F.col("source_size") * most_repeats)
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("full", F.coalesce(F.sum("cap").over(upto), F.lit(0)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")))
        .select("source", "source_size", "target")
    )


def _draw(doc_id: Column, seed: Column | int) -> Column:
    """A number from 0 up to 1 that depends on the id and the seed alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Per source: source_size, target, whole copies, the chance of one more, and the hash seed.

    ``sizes`` has doc_id, source and size, and is read several times.
    """
    targets = source_targets(sizes, weights, most_repeats)
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_repeats))))
    rates = saved(
        targets.withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        .withColumn("copies", F.floor("rate").cast("int"))
        .withColumn("chance", F.col("rate") - F.col("copies"))
        .drop("rate"),
        "source-rates",
    )
    drawn = with_source(sizes.select("doc_id", "source", "size"), rates).groupBy("source")
    extra = [
        F.sum(F.when(_draw(F.col("doc_id"), s) < F.col("chance"), F.col("size")).otherwise(0)).alias(f"s{s}")
        for s in range(SEEDS)
    ]
    wanted = F.max(F.col("chance") * F.col("source_size")).alias("wanted")
    tried = drawn.agg(wanted, *extra)
    misses = F.array(*[F.struct(F.abs(F.col(f"s{s}") - F.col("wanted")).alias("miss"), F.lit(s).alias("seed")) for s in range(SEEDS)])
    seeds = tried.select("source", F.array_min(misses)["seed"].alias("seed"))
    return saved(
        rates.alias("r")
        .join(seeds.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        .select("r.*", "s.seed"),
        "mixing-plan",
    )


def with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join rows with a saved table of one row per source; missing sources match each other."""
    right = per_source.withColumnRenamed("source", "source_of_plan")
    if per_source.count() <= BROADCAST_SOURCES:
        right = F.broadcast(right)
    return rows.join(right, rows["source"].eqNullSafe(right["source_of_plan"])).drop(right["source_of_plan"])


def copies_of(doc_id: Column) -> Column:
    """How often the mix takes a document, from its source's plan columns."""
    return F.col("copies") + (_draw(doc_id, F.col("seed")) < F.col("chance")).cast("int")


def mixed(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """The documents of the mix, each repeated as often as the mix takes it, columns unchanged.

    Documents without words keep their source's rate.  Rows with equal ids share their draw.
    """
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    plan = mixing_plan(sizes, weights, most_repeats)
    times = fresh_name("times", docs.columns)
    plan = plan.select("source", F.struct("copies", "chance", "seed").alias(times))
    taken = F.col(f"{times}.copies") + (
        _draw(F.col("doc_id"), F.col(f"{times}.seed")) < F.col(f"{times}.chance")
    ).cast("int")
    joined = with_source(docs, plan).withColumn(times, F.explode(F.array_repeat(F.lit(1), taken)))
    return joined.select(*docs.columns)


def source_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document the words that a mix weighing sources 1, 2, 3 in turn takes of it, beside its source's target."""
    docs = documents(spark, root)
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return with_source(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_of(F.col("doc_id"))).alias("taken"), "source"
    )
