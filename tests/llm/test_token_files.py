"""Token files give back exactly what the tokenizer makes of each text."""

import os
import random
import sys
import tempfile
import zlib
from types import SimpleNamespace

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cartwise.llm.token_files import TokenFile, WordEncoder, read_token_index, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, start int, part int"


def test_word_by_word_equals_whole_text():
    with open(PATH, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    rng, whole = random.Random(2), Tokenizer.from_file(PATH)
    letters = "aB'1 \t\ńé<|>sStT　!.한가\x00\x1f\x85 ΣİǅΩ"
    for _ in range(5000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 30)))
        assert np.frombuffer(encoder.encode(text, b""), encoder.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_words_remembered_in_the_pipeline_take_little_memory():
    with open(PATH, encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), corpus_pipeline.CACHED_WORDS)
    encoder.tokenizer = SimpleNamespace(encode=lambda word, add_special_tokens: SimpleNamespace(ids=[1, 2]))
    # Words made up for this test, all different.
    for k in range(1_100_000):
        encoder.encode(f"word{k:07d}", b"")
    assert sys.getsizeof(encoder) + sum(sys.getsizeof(w) + sys.getsizeof(ids) for w, ids in encoder.items()) < 70e6


def test_round_trip_and_single_documents(spark):
    rng = random.Random(3)
    texts = [None, "", "long " * 30_000] + [" ".join(rng.choices(["some", "Words", "and\nmore", "ünï"], k=rng.randint(1, 90)))
                                            for _ in range(400)]
    rows = [(rng.randrange(300) * 7, t, 0, 0) for t in texts] + [(None, "no id", 0, 0)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(PATH, encoding="utf-8") as f:
        files = write_token_files(spark.createDataFrame(rows, DOCS).repartition(3), f"file://{folder}/t", f.read(), 2)
    got = read_token_index(files, f"file://{folder}/t").orderBy("start").collect()
    whole, start = Tokenizer.from_file(PATH), 0
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    for r, (i, text, *_) in zip(got, order, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    names = [r.file for r in files.collect()]
    once = next(r for r in order if r[0] is not None and sum(r[0] == o[0] for o in order) == 1)
    found = [t for t in (TokenFile(f"file://{folder}/t", n).find(once[0]) for n in names) if t is not None]
    assert [t.tolist() for t in found] == [[*whole.encode(once[1] or "", add_special_tokens=False).ids, 2]]


def test_empty_table(spark):
    folder = "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(PATH, encoding="utf-8") as f:
        assert read_token_index(write_token_files(spark.createDataFrame([], DOCS), folder, f.read(), 2), folder).count() == 0
