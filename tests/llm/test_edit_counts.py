"""Counts after edits equal those of encoding the edited text from scratch."""

import os
import random

from tokenizers import Tokenizer

from cartwise.llm.edit_counts import PieceCounts, TokenTree, recount_after_edits

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_many_random_edits_of_one_text():
    with open(PATH, encoding="utf-8") as f:
        counts = PieceCounts(f.read())
    rng = random.Random(5)
    for _ in range(40):
        text = "".join(rng.choices("abc  \nDé1.", k=rng.choice([0, 1, 300, 3000])))
        tree = TokenTree.of(text, counts)
        for _ in range(60):
            start, removed = rng.randint(0, len(text) + 5), rng.choice([0, 1, 5, 700])
            new = "".join(rng.choices("xy \n", k=rng.choice([0, 1, 2, 400])))
            want = text[:min(start, len(text))] + new + text[min(start, len(text)) + removed:]
            text, encoded = tree.edit(text, start, removed, new, counts)
            assert text == want and (tree.chars[1], tree.tokens[1]) == (len(text), counts.of(text))
            assert encoded <= len(text)


def test_tables(spark):
    docs = spark.createDataFrame([(1, "one two three " * 200, 1), (2, None, 1), (3, "stays", 1), (None, "no id", 1)],
                                 "doc_id long, text string, seq int")
    edits = spark.createDataFrame([(1, 2, 0, 3, "seven"), (1, 1, 4, None, "x"), (2, 1, None, 5, "new text"), (9, 1, 0, 0, "z"),
                                   (None, 1, 0, 0, "z")], "doc_id long, seq int, start int, removed int, inserted string")
    got = {r.doc_id: r for r in recount_after_edits(docs, edits, PATH).collect()}
    n = lambda text: len(Tokenizer.from_file(PATH).encode(text, add_special_tokens=False))
    text = "one two three " * 200
    assert got[1].n_tokens_before == n(text) and got[1].n_tokens == n("seven xtwo three " + text[14:])
    assert got[1].n_encoded_chars < 600 and (got[2].n_tokens_before, got[2].n_tokens) == (0, n("new text"))
    assert got[3].n_tokens == got[3].n_tokens_before and got[None].n_encoded_chars == 0
    assert recount_after_edits(docs.limit(0), edits, PATH).count() == 0


def test_each_text_of_null_and_repeated_ids_is_counted_by_itself(spark):
    texts = [(None, "no id"), (None, "nor has this longer text"), (None, "no id"), (None, None), (7, "short"), (7, "one two three " * 200), (7, "short")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    edits = spark.createDataFrame([(7, 1, 1000, 3, "seven"), (None, 1, 0, 0, "z")],
                                  "doc_id long, seq int, start int, removed int, inserted string")
    n = lambda text: len(Tokenizer.from_file(PATH).encode(text, add_special_tokens=False))
    edited = lambda i, text: text if i is None else text[:1000] + "seven" + text[1003:]
    got = [(r.doc_id or 0, r.n_tokens_before, r.n_tokens) for r in recount_after_edits(docs, edits, PATH).collect()]
    assert sorted(got) == sorted((i or 0, n(t or ""), n(edited(i, t or ""))) for i, t in texts)
