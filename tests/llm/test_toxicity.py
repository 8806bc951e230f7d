"""The clause grammar, learned insults and their accuracy on made-up texts."""

import random

from cartwise.llm.toxicity import Grammar, clause_weight, clause_weights, compose, drop_toxic, toxicity_scores

DOCS = "doc_id long, text string, score double, toxic string"
LABELS = "doc_id long, toxic int, text string"


def test_clauses_are_weighed_by_their_context():
    automaton = Grammar({}, (0, 0, 0)).automaton()
    weight = lambda text: sum(clause_weights(text, automaton))
    plain, aimed = weight("what an idiot"), weight("you are an idiot")
    assert aimed > plain > weight("that is not an idiot") > 0 and weight("she said an idiot") < plain
    assert weight("i will kill you") > 0 == weight("kill the process") == weight("idiotism is no word here")
    assert len(clause_weights("you idiot. you fool!", automaton)) == 2


def test_negated_and_reported_threats_are_weaker_in_either_word_order():
    automaton = Grammar({}, (0, 0, 0)).automaton()
    weight = lambda text: sum(clause_weights(text, automaton))
    assert weight("i will kill you") > weight("he said i will kill you") > weight("i will not kill you") > 0
    assert weight("you i will kill") > weight("you i will kill he said") > weight("you i will never kill") > 0


def plain_weight(symbols):
    """The rules applied to a whole clause, without states."""
    total, waiting, used = 0.0, None, 0
    for i, (symbol, weight) in enumerate(symbols):
        before = [s for s, _ in symbols[:i]]
        since = before[used:]
        negated = "negation" in since and "gap" not in since[len(since) - since[::-1].index("negation"):]
        if symbol in ("insult", "threat") and negated:
            used = i
        if symbol == "insult":
            total += weight * (0.4 if negated else 1) * (1.3 if "target" in before else 1)
        elif symbol == "threat" and "target" in before:
            total += weight * (0.3 if negated else 1)
        elif symbol == "threat":
            waiting = max(waiting or 0, 0.3 if negated else 1)
        elif symbol == "target" and waiting:
            total, waiting = total + weight * waiting, None
    return total * (0.5 if "report" in dict(symbols) else 1)


def test_composed_machine_follows_the_rules_on_random_clauses():
    rng = random.Random(5)
    for _ in range(3000):
        symbols = rng.choices(["insult", "threat", "target", "negation", "report", "gap", "insult", "threat"], k=rng.randint(0, 9))
        clause = [(s, rng.choice([1.0, 3.0]) if s == "insult" else 1.0) for s in symbols]
        assert abs(clause_weight(clause) - plain_weight(clause)) < 1e-9, clause


def test_only_toxic_rows_go_whatever_their_ids(spark):
    # Made-up texts: a toxic one shares its id with a clean one, and another has no id.
    bad, good = "you are a stupid idiot and a moron", "a fine day in the park"
    rows = [(1, bad, 0.1, "a"), (1, good, 0.2, "b"), (None, bad, None, None), (None, good, None, None), (2, None, None, "c")]
    kept = drop_toxic(spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS))
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(repr(r) for r in rows if r[1] != bad)


def test_composition_feeds_one_machine_to_the_next():
    upper = {("plain", "a"): ("plain", "b", 2.0)}
    count = {("plain", "b"): ("seen", "c", 3.0)}
    assert compose(upper, count)["plain/plain", "a"] == ("plain/seen", "c", 6.0)


def made_up(n, seed):
    """Texts of invented words; toxic ones carry words on the invented stem "grimp"."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ba", "ro", "ti", "len", "su", "ka"], k=rng.randint(2, 4)))
    docs, labels = [], []
    for i in range(n):
        words, toxic = [word() for _ in range(rng.randint(20, 200))], rng.random() < 0.15
        for _ in range(rng.randint(2, 6) * toxic):
            words.insert(rng.randrange(len(words)), "grimp" + word())
        docs.append((i, " ".join(words), None, None))
        labels.append((i, int(toxic), None))
    return docs, labels


def test_learned_insults_find_held_out_texts(spark):
    docs, labels = made_up(1500, 1)
    docs += [(5000, None, None, None), (5001, "", None, None), (None, "ba ro", None, None)]
    labels += [(5000, 1, None), (7, None, None), (None, 1, None), (9999, 1, None)]
    truth = {i: t for i, t, _ in labels[:1500]}
    frame, marked = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    got = {r.doc_id: r for r in toxicity_scores(frame, marked).collect()}
    unseen = [i for i in truth if got[i].held_out]
    assert sum(got[i].predicted == truth[i] for i in unseen) >= 0.98 * len(unseen)
    assert got[5000].predicted == got[5001].predicted == got[None].predicted == 0
    kept = drop_toxic(frame, marked)
    assert kept.columns == frame.columns and kept.count() == sum(r.predicted == 0 for r in got.values())


def test_without_labels_the_starting_words_remain(spark):
    rows = [(1, "you are a stupid idiot and a moron", None, None), (2, "a fine day in the park", None, None)]
    got = toxicity_scores(spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS)).collect()
    assert {r.doc_id: r.predicted for r in got} == {1: 1, 2: 0}
    assert toxicity_scores(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
