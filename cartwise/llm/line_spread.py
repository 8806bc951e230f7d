"""Removing lines that many sites share.

A navigation bar, a licence line or a cookie notice is the same text on many
sites.  Per distinct line, a HyperLogLog sketch estimates on how many sites it
occurs; sketches of parts of the data merge, so a line with billions of copies
is summed up before it is shuffled.  Only where the estimate is too close to
the threshold to trust are the sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.session import stored

LINE_BREAK = "\n"


def line_key(line: Column) -> Column:
    """A 128-bit key of a line without its outer white space."""
    clean = F.trim(line)
    return F.struct(F.xxhash64(clean, F.lit(1)).alias("a"), F.xxhash64(clean, F.lit(2)).alias("b"))


def _lines(docs: DataFrame) -> DataFrame:
    return (docs.select(F.col("source").cast("string").alias("site"), F.explode(F.split("text", LINE_BREAK)).alias("line"))
            .filter(F.trim("line") != "").select("site", line_key(F.col("line")).alias("key")))


def widespread_lines(docs: DataFrame, min_sites: int, sketch_bits: int = 11) -> DataFrame:
    """Keys of the lines found on at least ``min_sites`` distinct sites.

    Estimates within four standard errors of the threshold are replaced by
    exact counts.  A null site is no site.
    """
    margin = 4 * 1.04 / 2 ** (sketch_bits / 2)
    lines = _lines(docs)
    spread = stored(lines.groupBy("key").agg(F.count("site").alias("n"),
                                             F.hll_sketch_agg("site", F.lit(sketch_bits)).alias("sketch"))
                    .filter(F.col("n") >= min_sites)
                    .select("key", F.hll_sketch_estimate("sketch").alias("sites"))
                    .filter(F.col("sites") >= min_sites * (1 - margin) - 1), "line-spread")
    sure = spread.filter(F.col("sites") > min_sites * (1 + margin) + 1).select("key")
    close = spread.filter(F.col("sites") <= min_sites * (1 + margin) + 1).select("key")
    # Distinct pairs first: a line's many copies on one site collapse before the shuffle.
    counted = (lines.join(close, "key", "left_semi").distinct().groupBy("key").agg(F.count("site").alias("sites"))
               .filter(F.col("sites") >= min_sites).select("key"))
    return sure.unionByName(counted)


def remove_widespread_lines(docs: DataFrame, min_sites: int = 8, sketch_bits: int = 11) -> DataFrame:
    """Documents without the lines that at least ``min_sites`` sources share.

    Returns doc_id, text and n_removed (lines taken out).  Lines are compared
    without their outer blanks; blank lines stay.  A null text stays null with
    0 lines removed.  Rows with the same doc_id are cleaned one by one.
    """
    boilerplate = stored(widespread_lines(docs, min_sites, sketch_bits), "boilerplate-lines")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    # Only ids, keys and hashes meet the line table; texts are joined once, with the few that change.
    found = (rows.select("doc_id", "text_hash", F.explode(F.array_distinct(F.transform(
                F.split("text", LINE_BREAK), line_key))).alias("key"))
             .join(boilerplate, "key", "left_semi")
             .groupBy("doc_id", "text_hash").agg(F.collect_set("key").alias("drop")))
    cleaned = (rows.alias("r").join(found.alias("f"), F.expr("r.doc_id <=> f.doc_id AND r.text_hash = f.text_hash"), "left")
               .select("r.doc_id", "r.text", F.split("r.text", LINE_BREAK).alias("lines"), "f.drop"))
    kept = F.filter("lines", lambda line: ~F.array_contains("drop", line_key(line)))
    return (cleaned.withColumn("kept", F.when(F.col("drop").isNotNull(), kept))
            .select("doc_id",
                    F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join("kept", LINE_BREAK)).alias("text"),
                    F.when(F.col("drop").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("long").alias("n_removed")))
