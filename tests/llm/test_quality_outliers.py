"""Counts of the quality rules against plain loops, and rejection of planted outliers."""

import random
import re

from cartwise.llm.quality_outliers import judge_quality

DOCS = "doc_id long, text string, lang string, source string, x int, distance int"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered)


def test_counts_equal_plain_loops(spark):
    rng = random.Random(4)
    pieces = ["a", "b", "é", " x", "#&", "c\x1cd", "日本", "\n", "\n", "\t", " ", "\v", "the", "word"]
    texts = [None, "", " \n \n", "a b c d e a b c d e", "x\nx\n\n\n x\nx"]
    texts += [rng.choice(["", " "]).join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(200)]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["s", None]), 0, 0) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    for i, t, *_ in rows:
        r, want = got[i], counts(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0]) and not (r.base_failed and r.kept)


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    plain = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(60, 300))).capitalize() + "."
    rows = [(i, plain(), "en", f"s{i % 2}", 0, 0) for i in range(900)]
    rows += [(1000 + i, plain().upper() + " !!" * 40, "en", "s0", 0, 0) for i in range(20)]
    rows += [(2000 + i, plain().replace(" ", " | "), "en", "s1", 0, 0) for i in range(20)]
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, DOCS)).filter("kept").collect()}
    assert not {i for i in kept if i >= 1000} and len(kept) >= 895


def test_rare_sources_and_languages_are_judged_by_wider_groups(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    plain = lambda: " ".join(rng.choices(vocabulary, k=rng.randint(60, 300))).capitalize() + "."
    # Made-up junk: every word is followed by a bar.
    junk = lambda: plain().replace(" ", " | ")
    rows = [(i, plain(), "en", "large", 0, 0) for i in range(600)]
    rows += [(1000, junk(), "en", "lone", 0, 0), (1001, junk(), None, None, 0, 0)]
    rows += [(1010 + i, junk(), "en", "few", 0, 0) for i in range(8)]
    rows += [(2000, plain(), "en", "rare", 0, 0), (2001, plain(), "xx", None, 0, 0), (2002, plain(), None, "large", 0, 0)]
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(rows, DOCS)).filter("kept").collect()}
    assert {i for i in kept if i >= 1000} == {2000, 2001, 2002} and len(kept) >= 595


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], DOCS)).count() == 0
