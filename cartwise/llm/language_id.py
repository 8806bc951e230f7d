"""Language identification by cross-parsing entropy.

A text is cut into the longest phrases that occur somewhere in a reference
text of a language.  In its own language the phrases are long and few, in a
foreign one short and many; their number times the cost of pointing into the
reference estimates the cross entropy, and the cheapest language wins.

Longest matches come from a suffix automaton of the reference.  With missing
transitions replaced by a new start, parsing is a plain table walk, which
numpy takes for many pieces of text and all languages at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.functions.session import stored
from cartwise.llm.folds import held_out

# Labelled documents per language that references are made from, and the letters and blanks taken.
REFERENCE_DOCS = 200
REFERENCE_CHARS = 40_000
# Most frequent letters that have a code of their own; all others are never matched.
LETTERS = 62
UNKNOWN, BLANK = 0, 1
UNDECIDED = "und"
# Texts are parsed in pieces of this length, side by side.
PIECE = 512


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def plain_letters(text: str) -> str:
    """``text`` in lower case with every run of other characters than letters as one blank."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


class Parser:
    """Counts the phrases of texts against one reference text per language."""

    def __init__(self, references: dict[str, str]):
        self.languages = sorted(references)
        frequent = Counter("".join(references.values()).replace(" ", "")).most_common(LETTERS)
        self.codes = np.where(_is_letter(), UNKNOWN, BLANK).astype(np.uint8)
        for k, (letter, _) in enumerate(frequent):
            self.codes[ord(letter)] = k + 2
        self.width = LETTERS + 2
        self.letter = _is_letter()
        self.tables = [self._walk_table(self.encoded(references[lang])) for lang in self.languages]
        # What pointing to a place in the reference costs, in bits.
        self.cost = np.array([np.log2(len(references[lang]) + 2) for lang in self.languages])

    def encoded(self, text: str) -> np.ndarray:
        """Letter codes of ``text``, with each run of other characters as one blank."""
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        blank = codes == BLANK
        return codes[~(blank & np.concatenate([[True], blank[:-1]]))] if len(codes) else codes

    def _walk_table(self, reference: np.ndarray) -> np.ndarray:
        """The suffix automaton as a table of next places, twice the row start plus 1 where a new phrase begins."""
        following, link, length, last = [{}], [-1], [0], 0
        for c in reference.tolist():
            if c == UNKNOWN:
                last = 0
                continue
            state, p = len(following), last
            following.append({})
            link.append(0)
            length.append(length[last] + 1)
            while p >= 0 and c not in following[p]:
                following[p][c] = state
                p = link[p]
            if p >= 0:
                q = following[p][c]
                if length[q] == length[p] + 1:
                    link[state] = q
                else:
                    copy = len(following)
                    following.append(dict(following[q]))
                    link.append(link[q])
                    length.append(length[p] + 1)
                    while p >= 0 and following[p].get(c) == q:
                        following[p][c] = copy
                        p = link[p]
                    link[q] = link[state] = copy
            last = state
        # The last row is where a phrase has yet to start: at the beginning and after an unknown letter.
        start = np.full(self.width, 2 * len(following) * self.width + 1, np.int32)
        for c, to in following[0].items():
            start[c] = 2 * to * self.width + 1
        table = np.tile(start, (len(following) + 1, 1))
        for state, edges in enumerate(following):
            for c, to in edges.items():
                table[state, c] = 2 * to * self.width
        return table.ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text (rows) and language (columns)."""
        coded = [self.encoded(t) for t in texts]
        pieces = np.array([-(-len(c) // PIECE) for c in coded], np.int64)
        owner = np.repeat(np.arange(len(texts)), pieces)
        lengths = np.concatenate([np.zeros(0, np.int64), *(np.minimum(PIECE, len(c) - PIECE * np.arange(n))
                                                           for c, n in zip(coded, pieces))]).astype(np.int64)
        order = np.argsort(-lengths, kind="stable")
        grid = np.zeros((len(owner), PIECE), np.uint8)
        grid[np.arange(PIECE) < lengths[:, None]] = np.concatenate([np.zeros(0, np.uint8), *coded])
        steps = np.ascontiguousarray(grid[order].T)
        active = np.searchsorted(-lengths[order], -np.arange(PIECE), side="left")
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        for k, table in enumerate(self.tables):
            at = np.full(len(owner), len(table) - self.width, np.int32)
            begun = np.zeros(len(owner), np.int32)
            for column, n in zip(steps, active):
                if n == 0:
                    break
                to = table[at[:n] + column[:n]]
                begun[:n] += to & 1
                at[:n] = to >> 1
            np.add.at(counts[:, k], owner[order], begun)
        return counts


# One parser per Python worker; building it takes longer than many a task.
_PARSERS: dict[str, Parser] = {}


def _parser(references: dict[str, str]) -> Parser:
    key = repr(sorted(references.items()))
    if key not in _PARSERS:
        _PARSERS.clear()
        _PARSERS[key] = Parser(references)
    return _PARSERS[key]


def _predict(references: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(references) if references else None
        for whole in batches:
            # Fewer texts at a time bound the memory that long ones take.
            for k in range(0, len(whole), 2000):
                batch = whole.slice(k, 2000)
                texts = [t.as_py() or "" for t in batch.column(1)]
                known = np.array([parser is not None and any(map(str.isalpha, t)) for t in texts], bool)
                names, scores = [UNDECIDED] * len(texts), np.zeros(len(texts))
                if known.any():
                    phrases = parser.phrases(texts)
                    bits = phrases * parser.cost
                    best = bits.argmin(1)
                    scores = known / np.exp2((bits.min(1, keepdims=True) - bits) / parser.cost).sum(1)
                    names = [parser.languages[b] if k else UNDECIDED for b, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                                 ["doc_id", "lang_pred", "score"])
    return run


def reference_texts(docs: DataFrame) -> dict[str, str]:
    """A reference text per language, from labelled documents that are not held out.

    Takes ``REFERENCE_DOCS`` documents per language, drawn by hash, and an
    equal part of each, ``REFERENCE_CHARS`` letters and blanks in all.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    drawn = labelled.select("doc_id", "lang").withColumn("turn", turn).filter(F.col("turn") <= REFERENCE_DOCS).select("doc_id")
    texts = stored(labelled.select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
                   .join(F.broadcast(drawn.distinct()), "doc_id"), "language-references")
    parts: dict[str, list[str]] = {}
    for row in texts.orderBy("lang", F.xxhash64("doc_id"), "doc_id").toLocalIterator():
        plain = plain_letters(row["text"] or "")
        if plain:
            parts.setdefault(row["lang"], []).append(plain)
    return {lang: " ".join(t[:max(1, REFERENCE_CHARS // min(len(ts), REFERENCE_DOCS))] for t in ts)[:REFERENCE_CHARS]
            for lang, ts in parts.items()}


def identify_languages(docs: DataFrame) -> DataFrame:
    """The language of every document's whole text.

    Learns from ``lang`` of documents that are not held out.  Returns doc_id,
    held_out, lang_pred and score (0 to 1, the share of the winner when each
    phrase more halves a language's chance).  Texts without a letter, and all
    texts if nothing is labelled, are ``und`` with score 0.  Equal costs go to
    the language that comes first by name.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(_predict(reference_texts(docs)), f"doc_id {kind}, lang_pred string, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
