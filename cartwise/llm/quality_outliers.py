"""Quality rules: plain limits, then robust multivariate outliers.

What is normal for a text depends on its language and source.  For each pair
of them, the minimum-covariance-determinant method estimates mean and
covariance of a few text statistics from the three quarters of documents that
lie closest together, so junk has no say in what is normal.  Documents far
from the centre by Mahalanobis distance are rejected, which catches unusual
combinations that no single limit would.

Each concentration step is a grouped aggregation over one small row per
document; estimates are one row per group and are broadcast, so that the
documents of a large group stay spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.session import stored
from cartwise.llm.shingles import WordHashes, mixed

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

# Statistics of a text with the spread that each is granted at least.  Shares
# go through a square root, which evens out their variance.
STATISTICS = {"word_length": 0.08, "upper": 0.06, "punctuation": 0.05, "symbols": 0.06, "digits": 0.12,
              "repeats": 0.15, "accents": 0.06}
P = len(STATISTICS)
# Share of documents that the estimates rest on.
CORE = 0.75
STEPS = 4
# Documents of smaller groups are judged by all of their language, or by the whole table if that is small too.
MIN_GROUP = 200
# Median of the chi-squared distribution with 7 degrees of freedom, and the distance that rejects.
CHI2_MEDIAN = 6.346
MAX_DISTANCE = 90.0

# Classes of UTF-8 bytes that are counted together.
LOWER, SPACE, UPPER, PUNCTUATION, SYMBOL, DIGIT, LEAD, FOLLOW = range(8)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, LOWER, np.uint8)
    classes[33:127] = PUNCTUATION
    for symbols, kind in ((b" \t\n\v\f\r", SPACE), (bytes(range(65, 91)), UPPER), (bytes(range(97, 123)), LOWER),
                          (b"#*$%&|<>", SYMBOL), (b"0123456789", DIGIT)):
        classes[list(symbols)] = kind
    classes[128:192] = FOLLOW
    classes[192:] = LEAD
    return classes


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Number of words inside runs of ``window`` words that occur at least twice."""
    if len(words) <= window:
        return 0
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for k in range(window):
        runs = mixed(runs + words[k:len(words) - window + 1 + k])
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    if len(counts) == len(runs):
        return 0
    twice = np.concatenate([np.zeros(window - 1, bool), counts[which] > 1, np.zeros(window - 1, bool)])
    return int(np.lib.stride_tricks.sliding_window_view(twice, window).any(1).sum())


def _repeated_lines(text: str) -> int:
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    seen, n = set(), 0
    for line in lines:
        n += line in seen and bool(line.strip(" \t\v\f\r"))
        seen.add(line)
    return n


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, classes = WordHashes(), _byte_classes()
    for batch in batches:
        rows = np.zeros((len(batch), 5), np.int64)
        stats = np.zeros((len(batch), P))
        for i, value in enumerate(batch.column(1)):
            text = value.as_py() or ""
            data = text.encode("utf-8", "surrogatepass")
            words = hashes.of_bytes(data)
            n = np.bincount(classes[np.frombuffer(data, np.uint8)], minlength=8)
            chars = len(data) - n[SPACE] - n[FOLLOW]
            repeats = repeated_words(words)
            rows[i] = len(words), chars, n[SYMBOL], _repeated_lines(text), repeats
            shares = np.array([n[UPPER], n[PUNCTUATION], n[SYMBOL], n[DIGIT], 0, n[LEAD]]) / max(1, chars)
            shares[4] = repeats / max(1, len(words))
            stats[i] = np.log(max(1, chars) / max(1, len(words))), *np.sqrt(shares)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c) for c in rows.T),
             pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * P), pa.array(stats.ravel())),
             batch.column(2), batch.column(3)],
            ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "x", "lang", "source"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts and statistics of every text, with the verdict of the plain rules."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return (docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))
            .mapInArrow(_measure, f"doc_id {kind}, {counts}, x array<double>, lang string, source string")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))


def _with_groups(stats: DataFrame) -> DataFrame:
    """Adds ``group``, the narrowest group with enough documents, and ``groups``, all whose estimates a document enters.

    A document belongs to its language and source, to its language and to the
    whole table.  Groups that nothing is judged by are left out of ``groups``.
    """
    source = F.concat(F.lit("source "), F.to_json(F.struct("s.lang", "s.source")))
    language = F.concat(F.lit("language "), F.to_json(F.struct("s.lang")))
    sizes = stats.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    by_lang = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.min("n").alias("n_least"))
    least = by_lang.agg(F.min("n_lang").alias("n_least_lang"))
    large, large_lang = F.col("n") >= MIN_GROUP, F.col("n_lang") >= MIN_GROUP
    entered = F.array(F.when(large, source), F.when(large_lang & (F.col("n_least") < MIN_GROUP), language),
                      F.when(F.col("n_least_lang") < MIN_GROUP, F.lit("all")))
    groups = (sizes.alias("s").join(by_lang.alias("l"), F.expr("s.lang <=> l.lang")).crossJoin(F.broadcast(least))
              .select("s.lang", "s.source", F.when(large, source).when(large_lang, language).otherwise("all").alias("group"),
                      F.array_compact(entered).alias("groups")))
    return (stats.alias("d").join(groups.alias("g"), F.expr("d.lang <=> g.lang AND d.source <=> g.source"))
            .select("d.*", "g.group", "g.groups"))


def _distance(x: str, mean: str, precision: str) -> Column:
    """Squared Mahalanobis distance, written out term by term."""
    off = [F.col(x)[i] - F.col(mean)[i] for i in range(P)]
    return sum(F.col(precision)[i * P + j] * off[i] * off[j] * (1 if i == j else 2) for i in range(P) for j in range(i, P))


def _estimates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean and inverse covariance of each group from its sums."""
    floor = np.diag(np.array(list(STATISTICS.values())) ** 2)
    for sums in frames:
        out = []
        for row in sums.itertuples(index=False):
            mean = np.array(row.s) / row.n
            square = np.zeros((P, P))
            square[np.triu_indices(P)] = np.array(row.q) / row.n
            covariance = square + np.triu(square, 1).T - np.outer(mean, mean)
            out.append((row.group, list(mean), list(np.linalg.inv(covariance + floor).ravel())))
        yield pd.DataFrame(out, columns=["group", "mean", "precision"])


def robust_estimates(stats: DataFrame) -> DataFrame:
    """Per group, the centre and inverse covariance of its most concentrated part.

    ``stats`` has ``group`` and the statistics ``x``.  Starts from medians and
    repeats: keep the documents closest to the centre, estimate again.
    ``scale`` makes the median distance what it is for normal data.
    """
    medians = F.array(*[F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(P)])
    start = [0.0 if i != j else float(spread) ** -2 for i, spread in enumerate(STATISTICS.values()) for j in range(P)]
    estimates = stored(stats.groupBy("group").agg(medians.alias("mean")).withColumn("precision", F.lit(start)), "outlier-estimates")
    rows = stats.select("group", "x")
    for _ in range(STEPS):
        near = rows.join(F.broadcast(estimates), "group").withColumn("d2", _distance("x", "mean", "precision")).select("group", "x", "d2")
        reach = near.groupBy("group").agg(F.percentile_approx("d2", CORE, 1000).alias("reach"))
        sums = (near.join(F.broadcast(reach), "group").filter("d2 <= reach").groupBy("group")
                .agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(P)]).alias("s"),
                     F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(P) for j in range(i, P)]).alias("q")))
        estimates = stored(sums.mapInPandas(_estimates, "group string, mean array<double>, precision array<double>"), "outlier-estimates")
    middle = (rows.join(F.broadcast(estimates), "group").groupBy("group")
              .agg(F.percentile_approx(_distance("x", "mean", "precision"), 0.5, 1000).alias("median")))
    return stored(estimates.join(middle, "group").select(
        "group", "mean", "precision", (CHI2_MEDIAN / F.greatest("median", F.lit(CHI2_MEDIAN / 4))).alias("scale")), "outlier-estimates")


def judge_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Which documents pass the plain rules and are no outliers.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    repeated runs of five), base_failed, kept and distance (squared, from the
    centre of the group).  Null and empty texts have no words and fail.  Null
    languages and sources form groups of their own; repeated rows are judged
    each.
    """
    stats = stored(text_statistics(docs), "text-statistics")
    grouped = _with_groups(stats)
    estimates = robust_estimates(grouped.filter("NOT base_failed").select(F.explode("groups").alias("group"), "x"))
    distance = F.coalesce(_distance("x", "mean", "precision") * F.col("scale"), F.lit(0.0))
    return (grouped.join(F.broadcast(estimates), "group", "left").withColumn("distance", distance)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("distance") <= max_distance)).alias("kept"), "distance"))
