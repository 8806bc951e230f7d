"""Toxicity scores from a weighted grammar of clauses.

Five small transducers read the marked words of a clause from left to right.
The first weakens what is negated, the second notes reported speech, the third
finds out what is aimed at a person, and the last two match insults and
threats; a threat needs a target, before or after it.  Composed, they are one
machine that turns "you are an idiot" into a strong match and "he said that
you are no idiot" into a weak one.

The insult vocabulary starts from a short list and grows by words and word
stems that labelled toxic texts use far more often than others.  A logistic
model turns the matched weight of a text into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.session import stored
from cartwise.llm.folds import held_out
from cartwise.llm.shingles import small_batches
from cartwise.llm.toxicity_words import INSULTS, NEGATIONS, REPORTS, TARGETS, THREATS

# Labelled documents to learn from, at most; they are drawn by hash.
MAX_LABELLED = 20_000
# Words and stems that the grammar keeps, at most.
MAX_LEARNED = 4_000
STEM_LENGTHS = range(4, 9)
# Standard errors by which a word must be more frequent in toxic texts.
CAUTION = 1.5
TOXIC_FROM = 0.3

WORD = regex.compile(r"[\p{L}\p{M}\p{N}']+")
CLAUSE_END = regex.compile(r"[.!?;:\n]")
# A gap of this many characters ends the reach of a negation.
REACH = 30

# A transducer: (state, symbol) -> (next state, symbol, factor).  Pairs not
# listed keep the state and pass the symbol on at its full weight.
Transducer = dict[tuple[str, str], tuple[str, str, float]]

NEGATION: Transducer = {
    ("plain", "negation"): ("negated", "", 1.0),
    ("negated", "insult"): ("plain", "insult", 0.4),
    ("negated", "threat"): ("plain", "weak threat", 1.0),
    ("negated", "gap"): ("plain", "gap", 1.0),
}
REPORTED: Transducer = {("plain", "report"): ("reported", "", 1.0)}
TARGET: Transducer = {
    ("plain", "target"): ("aimed", "target", 1.0),
    ("aimed", "insult"): ("aimed", "insult", 1.3),
    ("aimed", "threat"): ("aimed", "aimed threat", 1.0),
    ("aimed", "weak threat"): ("aimed", "aimed threat", 0.3),
}
INSULT: Transducer = {("plain", "insult"): ("plain", "match", 1.0)}
# A threat without a target yet waits for one, and remembers whether it was negated.
THREAT: Transducer = {
    ("plain", "aimed threat"): ("plain", "match", 1.0),
    ("plain", "threat"): ("threatened", "", 1.0),
    ("plain", "weak threat"): ("weakly threatened", "", 1.0),
    ("weakly threatened", "threat"): ("threatened", "", 1.0),
    ("threatened", "target"): ("plain", "match", 1.0),
    ("weakly threatened", "target"): ("plain", "match", 0.3),
}
# Weight of a whole clause that ends in reported speech, wherever the reporting verb stands.
REPORTED_CLAUSE = 0.5


def compose(*machines: Transducer) -> Transducer:
    """The transducer that feeds what each machine writes to the next.

    Its states are the machines' states joined by ``/``; a machine starts in
    ``plain``.
    """
    symbols = {symbol for machine in machines for _, symbol in machine}
    states = [sorted({"plain", *(a for a, _ in m), *(to for to, _, _ in m.values())}) for m in machines]
    out = {}
    for state in product(*states):
        for symbol in symbols:
            written, factor, after = symbol, 1.0, []
            for part, machine in zip(state, machines):
                part, written, weight = machine.get((part, written), (part, written, 1.0)) if written else (part, "", 1.0)
                after.append(part)
                factor *= weight
            out["/".join(state), symbol] = ("/".join(after), written, factor)
    return out


CLAUSE = compose(NEGATION, REPORTED, TARGET, INSULT, THREAT)
START = "plain/plain/plain/plain/plain"


@dataclass
class Grammar:
    """Weights of learned insults (stems end in ``*``) and the logistic model over text features."""

    learned: dict[str, float]
    model: tuple[float, float, float]

    def automaton(self) -> ahocorasick.Automaton:
        """Finds all vocabulary in a text; values are (length, whole word, symbol, weight)."""
        words = {w: (s, 1.0) for s, ws in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS),
                                           ("report", REPORTS)) for w in ws}
        words |= {w: ("insult", 3.0) for w in INSULTS}
        words |= {w: ("insult", weight) for w, weight in self.learned.items()}
        found: dict[str, list] = {}
        for word, (symbol, weight) in words.items():
            key = word.rstrip("*")
            found.setdefault(key, []).append((len(key), not word.endswith("*"), symbol, weight))
        machine = ahocorasick.Automaton()
        for key, values in found.items():
            machine.add_word(key, values)
        machine.make_automaton()
        return machine

    def scores(self, features: list[tuple[float, float, int]]) -> np.ndarray:
        """Probability that texts with these features are toxic."""
        bias, amount, density = self.model
        x = np.array(features, float).reshape(-1, 3)
        return 1 / (1 + np.exp(-(bias + amount * x[:, 0] + density * x[:, 1])))


def marked_words(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str, float]]:
    """Vocabulary that begins a word of lower-cased ``text``: (start, end, symbol, weight), best per word."""
    best: dict[int, tuple[int, int, str, float]] = {}
    for last, values in automaton.iter(text):
        for length, whole, symbol, weight in values:
            start = last - length + 1
            if start and text[start - 1].isalnum() or whole and last + 1 < len(text) and text[last + 1].isalnum():
                continue
            if start not in best or best[start][3] < weight:
                best[start] = (start, last + 1, symbol, weight)
    return [best[k] for k in sorted(best)]


def clause_weight(symbols: Iterable[tuple[str, float]]) -> float:
    """Matched weight of one clause, given as its symbols and their weights."""
    state, total = START, 0.0
    for symbol, weight in symbols:
        state, written, factor = CLAUSE.get((state, symbol), (state, symbol, 1.0))
        if written == "match":
            total += factor * weight
    return total * REPORTED_CLAUSE if "reported" in state else total


def clause_weights(text: str, automaton: ahocorasick.Automaton) -> list[float]:
    """Weight of every matched clause of ``text``."""
    clauses, end = [[]], 0
    for start, stop, symbol, weight in marked_words(text, automaton):
        if CLAUSE_END.search(text, end, start):
            clauses.append([])
        elif start - end > REACH:
            clauses[-1].append(("gap", 0.0))
        clauses[-1].append((symbol, weight))
        end = stop
    return [w for w in map(clause_weight, clauses) if w]


def _features(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float, int]:
    """Log of the matched weight, log of the same per 1,000 characters, matched clauses."""
    clauses = clause_weights((text or "").lower(), automaton)
    total = sum(clauses)
    return math.log1p(total), math.log1p(1000 * total / (len(text or "") + 200)), len(clauses)


def _score_texts(grammar: Grammar):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = grammar.automaton()
        for batch in batches:
            rows = [_features(t.as_py(), automaton) for t in batch.column("text")]
            x = np.array(rows, float).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(grammar.scores(rows)), pa.array(x[:, 2].astype(np.int64)), pa.array(x[:, 0]), pa.array(x[:, 1])],
                ["doc_id", "score", "n_clauses", "amount", "density"])
    return run


def _score(texts: DataFrame, grammar: Grammar) -> DataFrame:
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(
        _score_texts(grammar), f"doc_id {kind}, score double, n_clauses long, amount double, density double")


def _count_units(wanted: frozenset[str] | None):
    """Arrow function counting in how many texts each word and stem occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = Counter()
            for text in batch.column(0):
                words = set(WORD.findall((text.as_py() or "").lower()))
                units = words | {w[:k] + "*" for w in words for k in STEM_LENGTHS if len(w) >= k}
                texts.update(units if wanted is None else units & wanted)
            yield pa.RecordBatch.from_arrays([pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.int64())],
                                             ["unit", "n"])
    return run


def _unit_counts(texts: DataFrame, least: int, wanted: frozenset[str] | None = None) -> dict[str, int]:
    """Words and stems found in at least ``least`` texts.

    With ``least`` a share of the texts, the result is bounded by the length
    of a text over that share, not by the number of texts.
    """
    counted = (texts.select("text").mapInArrow(_count_units(wanted), "unit string, n long")
               .groupBy("unit").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))
    return {r["unit"]: r["n"] for r in counted.toLocalIterator()}


def _learned_insults(texts: DataFrame) -> dict[str, float]:
    """Words and stems marked by toxic texts, each with its log odds, cautiously estimated."""
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return {}
    toxic = _unit_counts(texts.filter("toxic = 1"), max(3, n_toxic // 100))
    clean = _unit_counts(texts.filter("toxic = 0"), 1, frozenset(toxic))
    weights = {}
    for unit, n in toxic.items():
        low = (n - CAUTION * math.sqrt(n)) / n_toxic
        other = clean.get(unit, 0)
        high = (other + CAUTION * math.sqrt(other + 1)) / n_clean
        if low > high * math.e:
            weights[unit] = math.log(low / high)
    # A stem or word says no more than the shorter stem that it continues, unless it weighs more.
    kept = {u: w for u, w in weights.items()
            if all(weights.get(u.rstrip("*")[:k] + "*", 0) < w for k in STEM_LENGTHS if k < len(u.rstrip("*")) + (u[-1] != "*"))}
    return dict(sorted(kept.items(), key=lambda x: (-x[1] * toxic[x[0]], x[0]))[:MAX_LEARNED])


def _fit_logistic(x: np.ndarray, y: np.ndarray, prior=(-4.0, 2.0, 0.5), ridge: float = 0.5) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, held near ``prior`` where there is little data."""
    x = np.column_stack([np.ones(len(x)), x])
    prior = np.array(prior)
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(3), x.T @ (p - y) + ridge * (w - prior))
        w -= step
        if abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def learn_grammar(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Grammar:
    """A grammar learned from labelled documents outside the held-out quarter.

    ``labels`` has doc_id and toxic (0 or 1; others are ignored).  At most
    ``max_labelled`` documents are used, drawn by hash.  Without both kinds of
    label, the starting vocabulary and a fixed model remain.
    """
    drawn = (labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["text"]), "toxicity-labelled")
    learned = _learned_insults(texts)
    draft = Grammar(learned, (0.0, 0.0, 0.0))
    rows = _score(texts, draft).join(F.broadcast(drawn), "doc_id").select("amount", "density", "toxic").toPandas()
    return Grammar(learned, _fit_logistic(rows[["amount", "density"]].to_numpy(float), rows["toxic"].to_numpy(float)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Toxicity of every document as a probability.

    Returns doc_id, held_out (whether no label of this id may be learned
    from), score (0 to 1), predicted (1 from 0.3) and n_clauses (matched
    clauses).  Null and empty texts get the score of a text without a match.
    """
    return (_score(docs, learn_grammar(docs, labels, max_labelled))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "n_clauses"))


def drop_toxic(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs`` whose own text is not predicted toxic, with all their columns.

    Every row is judged by itself, so repeated and missing ids do not matter.
    """
    grammar = learn_grammar(docs, labels, max_labelled)
    # One automaton per Python worker and grammar, however many batches it sees.
    built: list[ahocorasick.Automaton] = []

    @F.arrow_udf("boolean")
    def toxic(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(grammar.automaton())
        return pa.array(grammar.scores([_features(t.as_py(), built[0]) for t in texts]) >= TOXIC_FROM)

    return docs.filter(~toxic("text"))
