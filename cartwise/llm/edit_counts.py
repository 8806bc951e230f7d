"""Token counts that follow edits without encoding whole documents again.

A document keeps a segment tree over its pre-tokens: leaves are runs of some
hundred characters that end after a blank, each with its length and token
count, and every inner node has the sums below it.  An edit finds its leaves
by position, has only those encoded again, and updates the sums above them.
If it removes the blank at the end of a leaf, the next leaf joins in, because
words may have grown together there.

This holds for tokenizers that drop white space: their tokens never cross a
blank, so the counts of pieces between blanks add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwise.functions.session import stored

LEAF_CHARS = 256
# Pieces that a Python worker remembers the token count of.
CACHED_PIECES = 1_000_000
BLANKS = " \n"


class PieceCounts(dict):
    """Token counts of pieces between blanks, each distinct piece encoded once."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False))
        if len(self) < CACHED_PIECES:
            self[piece] = n
        return n

    def of(self, text: str) -> int:
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_COUNTS: dict[int, PieceCounts] = {}


def _piece_counts(tokenizer_json: str) -> PieceCounts:
    """One table of counts per Python worker, shared by the tasks it runs."""
    key = hash(tokenizer_json)
    if key not in _COUNTS:
        _COUNTS.clear()
        _COUNTS[key] = PieceCounts(tokenizer_json)
    return _COUNTS[key]


class TokenTree:
    """Character and token sums over the leaves of one document.

    Both arrays are laid out as a heap: node ``i`` has the children ``2i`` and
    ``2i + 1``, and the second half are the leaves.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.n_leaves = len(chars) // 2

    @classmethod
    def of(cls, text: str, counts: PieceCounts) -> TokenTree:
        sizes, start = [], 0
        while start < len(text):
            cut = min((p for p in (text.find(b, start + LEAF_CHARS) for b in BLANKS) if p >= 0), default=len(text) - 1) + 1
            sizes.append((cut - start, counts.of(text[start:cut])))
            start = cut
        width = 1 << max(0, len(sizes) - 1).bit_length()
        chars = [0] * width + [s for s, _ in sizes] + [0] * (width - len(sizes))
        tokens = [0] * width + [t for _, t in sizes] + [0] * (width - len(sizes))
        for i in range(width - 1, 0, -1):
            chars[i] = chars[2 * i] + chars[2 * i + 1]
            tokens[i] = tokens[2 * i] + tokens[2 * i + 1]
        return cls(chars, tokens)

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds ``position`` (the last with text at the end), and where it starts."""
        node, start = 1, 0
        position = min(position, self.chars[1] - 1)
        while node < self.n_leaves:
            node *= 2
            if position - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Replaces a leaf's numbers and updates the sums above it."""
        more_chars, more_tokens = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more_chars
            self.tokens[leaf] += more_tokens
            leaf //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, counts: PieceCounts) -> tuple[str, int]:
        """The text after an edit, and how many characters had to be encoded for it.

        Positions beyond the end mean the end.
        """
        start = max(0, min(start, len(text)))
        stop = max(start, min(start + removed, len(text)))
        after = text[:start] + inserted + text[stop:]
        if not text:
            self.put(self.n_leaves, len(after), counts.of(after))
            return after, len(after)
        first, low = self.find(start)
        last, high = self.find(max(start, stop - 1))
        high += self.chars[last]
        growth = len(after) - len(text)
        while high < len(text) and after[low:high + growth][-1:] not in (" ", "\n"):
            last, high = self.find(high)
            high += self.chars[last]
        region = after[low:high + growth]
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        self.put(first, len(region), counts.of(region))
        return after, len(region)


def _build(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _piece_counts(tokenizer_json)
        for batch in batches:
            trees = [TokenTree.of(t.as_py() or "", counts) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([t.tokens[1] for t in trees], pa.int64()),
                 pa.array([t.chars for t in trees], pa.list_(pa.int32())), pa.array([t.tokens for t in trees], pa.list_(pa.int32()))],
                ["doc_id", "text_hash", "n_tokens", "tree_chars", "tree_tokens"])
    return run


def token_trees(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """The segment tree of every document: doc_id, text_hash, n_tokens, tree_chars, tree_tokens.

    A null text counts as an empty one, with 0 tokens.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _build(tokenizer_json), f"doc_id {kind}, text_hash long, n_tokens long, tree_chars array<int>, tree_tokens array<int>")


def _apply(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _piece_counts(tokenizer_json)
        for batch in batches:
            ids, texts, chars, tokens, edits = batch.columns
            before, out, trees, encoded = [], [], [], []
            for text, c, t, changes in zip(texts, chars, tokens, edits):
                text, tree, n = text.as_py() or "", TokenTree(c.as_py(), t.as_py()), 0
                before.append(tree.tokens[1])
                for e in changes.as_py() or []:
                    text, some = tree.edit(text, e["start"] or 0, e["removed"] or 0, e["inserted"] or "", counts)
                    n += some
                out.append(text)
                trees.append(tree)
                encoded.append(n)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(out, pa.string()), pa.array(before, pa.int64()), pa.array([t.tokens[1] for t in trees], pa.int64()),
                 pa.array(encoded, pa.int64()), pa.array([t.chars for t in trees], pa.list_(pa.int32())),
                 pa.array([t.tokens for t in trees], pa.list_(pa.int32()))],
                ["doc_id", "text", "n_tokens_before", "n_tokens", "n_encoded_chars", "tree_chars", "tree_tokens"])
    return run


def apply_edits(docs: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer_json: str) -> DataFrame:
    """Edited documents with their updated trees and token counts.

    ``edits`` has doc_id, seq (the order to apply them in), start, removed
    (characters) and inserted (text); a null start or removed is 0.  ``trees``
    is the result of ``token_trees`` on ``docs``.  If a doc_id has several
    texts, its edits apply to each of them.  Documents without edits keep their
    numbers; edits of unknown or null ids have no effect.  Returns doc_id, text,
    n_tokens_before, n_tokens, n_encoded_chars (what the edits had encoded),
    tree_chars, tree_tokens and text_hash (of the edited text).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # A key without nulls.  Edits find the hashes of their texts first, so that documents and trees are shuffled once.
    key, text = F.to_json(F.struct("doc_id")).alias("key"), ["key", "text_hash"]
    per_doc = (edits.filter("doc_id IS NOT NULL").select(key, F.struct("seq", "start", "removed", "inserted").alias("edit"))
               .groupBy("key").agg(F.sort_array(F.collect_list("edit")).alias("edits")))
    per_text = trees.filter("doc_id IS NOT NULL").select(key, "text_hash").distinct().join(per_doc, "key")
    single = trees.select(key, "text_hash", "tree_chars", "tree_tokens").dropDuplicates(text)
    joined = (docs.select(key, F.xxhash64("text").alias("text_hash"), "doc_id", "text").join(single.join(per_text, text, "left"), text)
              .select("doc_id", "text", "tree_chars", "tree_tokens", "edits"))
    return joined.mapInArrow(_apply(tokenizer_json), f"doc_id {kind}, text string, n_tokens_before long, n_tokens long, "
                             "n_encoded_chars long, tree_chars array<int>, tree_tokens array<int>").withColumn("text_hash", F.xxhash64("text"))


def recount_after_edits(docs: DataFrame, edits: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token counts of all documents before and after ``edits``.

    Returns doc_id, n_tokens_before, n_tokens and n_encoded_chars.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    trees = stored(token_trees(docs, tokenizer_json), "token-trees")
    return (apply_edits(docs, trees, edits, tokenizer_json)
            .select("doc_id", "n_tokens_before", "n_tokens", "n_encoded_chars"))
