"""Phrase counts against a direct longest-match parse, and held-out accuracy on made-up languages."""

import random

from cartwise.llm import language_id
from cartwise.llm.language_id import Parser, identify_languages, plain_letters

DOCS = "doc_id long, text string, lang string, source string, score string"


def phrases(text, reference):
    n = i = 0
    while i < len(text):
        k = 1
        while i + k < len(text) and text[i:i + k + 1] in reference:
            k += 1
        n, i = n + 1, i + k
    return n


def test_phrases_are_longest_matches():
    rng = random.Random(8)
    text = lambda letters, n: plain_letters("".join(rng.choices(letters, k=n)))
    references = {"x": text("aab c", 400), "y": text("abc d", 300)}
    parser = Parser(references)
    texts = [text("abcde ", rng.randint(1, 200)) or "a" for _ in range(50)]
    assert parser.phrases(texts).tolist() == [[phrases(t, references["x"]), phrases(t, references["y"])] for t in texts]


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(9)
    sound = {"p": ["ka", "lo", "mi", "te"], "q": ["kra", "ol", "im", "thé"], "r": ["xu", "lo", "ша", "ti"]}
    word = lambda lang: "".join(rng.choices(sound[lang], k=rng.randint(1, 4)))
    rows = []
    for i in range(600):
        lang = rng.choice("pqr")
        rows.append((i, ", ".join(word(lang) for _ in range(rng.randint(5, 400))), lang, "s", None))
    rows += [(900, None, "p", "s", None), (901, "12 !", "p", "s", None), (None, "ka lo mi te ka lo mi", None, None, None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, DOCS)).collect()}
    unseen = [(i, lang) for i, _, lang, *_ in rows[:600] if got[i].held_out]
    assert len(unseen) > 100 and sum(got[i].lang_pred == lang for i, lang in unseen) >= 0.98 * len(unseen)
    assert {got[i].lang_pred for i in (900, 901)} == {language_id.UNDECIDED} and got[None].lang_pred == "p"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labels_or_rows(spark):
    unlabelled = spark.createDataFrame([(1, "some text", None, None, None)], DOCS)
    assert identify_languages(unlabelled).first().lang_pred == language_id.UNDECIDED
    assert identify_languages(spark.createDataFrame([], DOCS)).count() == 0
