"""Finding benchmark items inside documents.

A test item is a few dozen words, a document may be thousands, so similarity
of the two says little; what counts is how much of the item the document
contains.  Items are partitioned by size, and the size sets the length of an
item's MinHash signature: with ``q`` shingles and a required containment
``c``, a document may lack at most ``floor((1 - c) * q)`` of them, so one more
than that of the smallest hashes cannot all be missing.  Every document that
shares a signature value is then verified by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.joins import broadcast_if_small
from cartwise.functions.session import stored

SHINGLE_WORDS = 5
# Signature values and item shingles are shipped to every task up to this many rows of two numbers.
BROADCAST_SHINGLES = 1_000_000


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``words`` words; a shorter text is one run.

    Words are runs of letters, marks and digits in lower case.  Null and
    wordless texts give an empty array.
    """
    tokens = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    runs = lambda h: F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - words, F.lit(0))),
                                 lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))
    # The inner array is bound to a name so that it is computed once per text.
    bound = F.transform(F.array(hashed), lambda h: F.when(F.size(h) > 0, runs(h)).otherwise(F.array().cast("array<bigint>")))
    return F.coalesce(F.get(bound, F.lit(0)), F.array().cast("array<bigint>"))


def item_signatures(items: DataFrame, containment: float) -> tuple[DataFrame, DataFrame]:
    """All shingles of the items and, of each, the signature to search by.

    ``items`` has item_id and text.  Equal texts under one id count once.
    Both results have item_id and shingle; the first also has n_shingles.
    """
    shingled = (items.select("item_id", F.array_distinct(shingle_hashes(F.col("text"))).alias("shingles"))
                .filter(F.size("shingles") > 0).distinct()
                .withColumn("n_shingles", F.size("shingles")))
    may_miss = F.floor(F.col("n_shingles") * (1 - containment) + 1e-9)
    signature = F.slice(F.sort_array("shingles"), F.lit(1), (may_miss + 1).cast("int"))
    everything = shingled.select("item_id", "n_shingles", F.explode("shingles").alias("shingle"))
    return everything, shingled.select("item_id", F.explode(signature).alias("shingle"))


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns doc_id, item_id, n_shared, n_shingles and containment (their
    ratio, at least the one asked for), one row per pair.  Rows with the same
    doc_id count as one document, null included; rows of items with the same
    item_id as separate variants, of which the best counts.
    """
    everything, signatures = item_signatures(items, containment)
    everything, signatures = stored(everything, "item-shingles"), stored(signatures, "item-signatures")
    texts = docs.select("doc_id", "text")
    hits = stored(texts.select("doc_id", F.explode(shingle_hashes(F.col("text"))).alias("shingle"))
                  .join(broadcast_if_small(signatures.select("shingle").distinct(), BROADCAST_SHINGLES), "shingle", "left_semi")
                  .distinct(), "leak-hits")
    candidates = hits.join(signatures, "shingle").select("doc_id", "item_id").distinct()
    suspects = hits.select("doc_id").distinct()
    shared = (texts.alias("t").join(suspects.alias("s"), F.expr("t.doc_id <=> s.doc_id"), "left_semi")
              .select("doc_id", F.explode(shingle_hashes(F.col("text"))).alias("shingle"))
              .join(broadcast_if_small(everything, BROADCAST_SHINGLES), "shingle")
              .select("doc_id", "item_id", "n_shingles", "shingle").distinct()
              .groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("n_shared"))
              .filter(F.col("n_shared") >= F.col("n_shingles") * containment - 1e-9))
    return (shared.alias("x").join(candidates.alias("c"), F.expr("x.doc_id <=> c.doc_id AND x.item_id <=> c.item_id"), "left_semi")
            .groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("n_shared", "n_shingles"), F.col("n_shared") / F.col("n_shingles")).alias("best"))
            .select("doc_id", "item_id", F.col("best.n_shared").alias("n_shared"),
                    F.col("best.n_shingles").cast("long").alias("n_shingles"),
                    (F.col("best.n_shared") / F.col("best.n_shingles")).alias("containment")))


def remove_leaked(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain none of the items, with all their columns."""
    leaked = stored(find_leaks(docs, items, containment).select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked-ids")
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(leaked, F.col("row.doc_id").eqNullSafe(F.col("leaked_id")), "left_anti").select("row.*"))
