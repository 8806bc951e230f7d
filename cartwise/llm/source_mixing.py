"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the mix in proportion to its weight, but never
more than ``max_epochs`` times its own words; what a capped source leaves over
goes to the others by weight.  The shares are the levels of a water-filling
problem: sources sorted by capacity per weight saturate one after the other,
so running sums over one row per source give the final level directly.

A source that must supply 1.4 times its words repeats every document once and
40% of its words a second time.  Those 40% are the documents with the lowest
seeded hashes, and the cut is found without sorting a source: words are summed
per hash range, and only the range that holds the cut is put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cartwise.functions.session import stored
from cartwise.llm.columns import word_count

# Hash ranges per source in which words are summed before the cut is located.
RANGE_BITS = 12
HASH_BITS = 63
# Single documents added after the cut to close the gap to the target.
FILLERS = 3


def _draw(seed: int, doc_id: Column) -> Column:
    """A seeded, uniformly spread, non-negative 63-bit number per document id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def source_targets(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Target words per source from one row per source (``source``, ``source_size``).

    Sources are taken by code point with null last and get ``weights`` in
    turn, starting over when the list ends.  The targets add up to all words
    of all sources whenever ``max_epochs`` is at least 1.  Adds ``target``.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    saturation = Window.orderBy("saturates_at", "turn")
    before = saturation.rowsBetween(Window.unboundedPreceding, -1)
    onwards = saturation.rowsBetween(0, Window.unboundedFollowing)
    return (
        sources
        .withColumn("turn", F.row_number().over(order) - 1)
        .withColumn("weight", F.element_at(cycle, (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("saturates_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything)
                              - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onwards))
        # The first source that the level does not saturate fixes it for all.
        .withColumn("water", F.min(F.when(F.col("level") <= F.col("saturates_at"),
                                          F.struct("saturates_at", "turn", "level"))).over(everything)["level"])
        .withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("water") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def _with_cuts(targets: DataFrame, sized: DataFrame) -> DataFrame:
    """Adds ``whole`` (repetitions of every document), ``cut`` and ``fillers``.

    Documents whose draw is at most ``cut`` are taken once more, and so are
    those drawn as ``fillers``, each the largest that fits into the words still
    missing.  ``cut`` is -1 where no document is below it.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (targets.withColumn("whole", F.floor(ratio).cast("long"))
            .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")))
    width = HASH_BITS - RANGE_BITS
    ranged = sized.withColumn("bucket", F.shiftright("draw", width))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
              .withColumn("below", F.coalesce(F.sum("words").over(running), F.lit(0))))
    at_cut = (ranges.alias("r").join(plan.alias("p"), F.expr("r.source <=> p.source"))
              .filter("r.below <= p.extra AND r.below + r.words > p.extra")
              .select("r.source", "r.bucket", "r.below", "p.extra"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("draw")) + F.col("below")
    cuts = (ranged.alias("d").join(at_cut.alias("c"), F.expr("d.source <=> c.source AND d.bucket = c.bucket"))
            .select("d.source", "d.draw", "d.size", "c.below", "c.extra", "c.bucket").withColumn("upto", upto)
            .groupBy("source", "extra", "below", "bucket")
            .agg(F.max(F.when(F.col("upto") <= F.col("extra"), F.struct("draw", "upto"))).alias("last"))
            .select("source", F.coalesce(F.col("last.draw"), F.shiftleft("bucket", width) - 1).alias("cut"),
                    (F.col("extra") - F.coalesce(F.col("last.upto"), F.col("below"))).alias("missing")))
    cuts = stored(cuts.withColumn("fillers", F.array().cast("array<bigint>")), "mixing-cuts")
    for _ in range(FILLERS):
        best = (sized.alias("d").join(cuts.alias("c"), F.expr("d.source <=> c.source AND d.draw > c.cut"))
                .filter("d.size > 0 AND d.size <= c.missing AND NOT array_contains(c.fillers, d.draw)")
                .groupBy("d.source").agg(F.max(F.struct("d.size", "d.draw")).alias("best")))
        cuts = stored(cuts.alias("c").join(best.alias("b"), F.expr("c.source <=> b.source"), "left")
                      .select("c.source", "c.cut", (F.col("c.missing") - F.coalesce("b.best.size", F.lit(0))).alias("missing"),
                              F.array_compact(F.array_append("c.fillers", F.col("b.best.draw"))).alias("fillers")), "mixing-cuts")
    return (plan.alias("p").join(cuts.alias("c"), F.expr("p.source <=> c.source"), "left")
            .select("p.source", "p.source_size", "p.target", "p.whole", F.coalesce("c.cut", F.lit(-1)).alias("cut"),
                    F.coalesce("c.fillers", F.array().cast("array<bigint>")).alias("fillers")))


def mixing_plan(docs: DataFrame, weights: Sequence[float], max_epochs: float = 3.0,
                seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Sized documents (doc_id, source, size, draw) and one plan row per source."""
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                               word_count(F.col("text")).alias("size"), _draw(seed, F.col("doc_id")).alias("draw")),
                   "mixing-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, stored(_with_cuts(source_targets(sources, weights, max_epochs), sized), "mixing-plan")


def _copies(draw: Column) -> Column:
    return F.col("p.whole") + ((draw <= F.col("p.cut")) | F.array_contains("p.fillers", draw)).cast("long")


def mixture_report(docs: DataFrame, weights: Sequence[float], max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """What the mix takes of every document.

    Returns doc_id, source, size (words), source_size, target (words the
    source should supply), copies and taken (words taken, repeats counted).
    Null and empty texts have size 0.  Rows that share a doc_id are drawn
    together; an empty table gives an empty result.
    """
    sized, plan = mixing_plan(docs, weights, max_epochs, seed)
    joined = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source"))
    return (joined.select("d.doc_id", "d.source", "d.size", "p.source_size", "p.target",
                          _copies(F.col("d.draw")).alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def mix_documents(docs: DataFrame, weights: Sequence[float], max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it.

    All columns are kept as they are; the text meets only the small plan table.
    """
    _, plan = mixing_plan(docs, weights, max_epochs, seed)
    plan = plan.withColumnRenamed("source", "plan_source")
    rows = docs.select(F.struct("*").alias("row"))
    copies = _copies(_draw(seed, F.col("d.row.doc_id")))
    return (rows.alias("d").join(plan.alias("p"), F.expr("CAST(d.row.source AS string) <=> p.plan_source"))
            .select("d.row", F.explode(F.array_repeat(F.lit(True), copies.cast(T.IntegerType()))))
            .select("row.*"))
