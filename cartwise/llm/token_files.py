"""Token ids on disk, compressed document by document with a shared dictionary.

Short documents compress badly on their own and cannot be read alone when
compressed together.  Here every document is a zstandard frame of its own that
refers to one dictionary, trained on serialised id arrays of the same corpus.

A token file holds, in this order: the magic bytes; the 32-byte SHA-256 of its
dictionary; the frames; the index (document ids, token counts, and the offset
of each frame and of the end of the last, all as 64-bit little-endian
integers); and a footer with the number of documents, how many of those at the
front have no id, bytes per token id and the offset of the index.  The
dictionary lies beside the token files, named after its hash.
"""

from __future__ import annotations

import hashlib
import struct
import threading
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from cartwise.functions.session import scratch_path, stored

MAGIC = b"TOKZ0001"
FOOTER = "<QQQQ"
FOOTER_BYTES = struct.calcsize(FOOTER)
# The dictionary is trained on this many documents; it affects file sizes only.
DICTIONARY_DOCS = 2_000
DICTIONARY_BYTES = 64 * 1024
# Encoded words that a Python worker remembers, and the longest of them, so that they take some 250 MB at most.
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64
# Seconds without a further task after which a worker forgets them.
IDLE_SECONDS = 5.0


class WordEncoder(dict):
    """Serialised ids of words, encoded by a tokenizer that never joins words.

    Encodes a text piece by piece between blanks and line feeds, and each
    distinct piece once, as long as it remembers fewer than ``limit``.  Suits
    tokenizers that drop white space.
    """

    def __init__(self, tokenizer_json: str, limit: int = CACHED_WORDS):
        super().__init__()
        self.limit = limit
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()
        if len(self) < self.limit and len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str | None, end: bytes) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))) + end


# One encoder per Python worker, so that tasks that follow each other share the words seen.
_ENCODERS: dict[tuple[str, int], WordEncoder] = {}


_forget: threading.Timer | None = None


def _encoder(tokenizer_json: str, limit: int) -> WordEncoder:
    if _forget:
        _forget.cancel()
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest(), limit
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json, limit)
    return _ENCODERS[key]


def _forget_when_idle() -> None:
    """Frees the encoders unless another task starts soon, so that later stages have the memory."""
    global _forget
    _forget = threading.Timer(IDLE_SECONDS, _ENCODERS.clear)
    _forget.daemon = True
    _forget.start()


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int) -> bytes:
    """A zstandard dictionary trained on the ids of ``DICTIONARY_DOCS`` documents; empty if there are too few."""
    encoder = WordEncoder(tokenizer_json)
    end = np.array([end_id], encoder.dtype).tobytes()
    texts = docs.select("text").filter("text <> ''").limit(DICTIONARY_DOCS)
    samples = [encoder.encode(row[0], end) for row in texts.toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_partition(folder: str, tokenizer_json: str, end_id: int, dictionary: bytes, cached_words: int):
    """Arrow function that writes its partition as one token file and returns a row about it.

    The file's name is new in every attempt: a repeated or lost task leaves at
    most a file that no row names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json, cached_words)
        end = np.array([end_id], encoder.dtype).tobytes()
        frames = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{root}/tokens-{uuid.uuid4().hex}.tokz"
        ids, counts, offsets, n_null = [], [], [len(MAGIC) + 32], 0
        with store.open_output_stream(name) as out:
            out.write(MAGIC + hashlib.sha256(dictionary).digest())
            for batch in batches:
                n_null += batch.column(0).null_count
                ids.append(batch.column(0).fill_null(0).to_numpy())
                for text in batch.column(1):
                    tokens = encoder.encode(text.as_py(), end)
                    frame = frames.compress(tokens)
                    out.write(frame)
                    counts.append(len(tokens) // encoder.dtype.itemsize)
                    offsets.append(offsets[-1] + len(frame))
            for part in (np.concatenate([np.zeros(0, np.int64), *ids]), counts, offsets):
                out.write(np.array(part, "<i8").tobytes())
            out.write(struct.pack(FOOTER, len(counts), n_null, encoder.dtype.itemsize, offsets[-1]))
        _forget_when_idle()
        if counts:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                              "file": [name.rpartition("/")[2]], "n_docs": pa.array([len(counts)], pa.int64()),
                                              "n_tokens": pa.array([sum(counts)], pa.int64())})
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      cached_words: int = CACHED_WORDS) -> DataFrame:
    """Encodes ``docs`` into token files in ascending order of doc_id.

    ``folder`` must be on storage that all executors share.  ``end_id`` follows
    each document; a null text is an empty one.  Documents without an id come
    first, rows with the same id stay together, and equal ids are ordered by
    text.  Each worker remembers up to ``cached_words`` encoded words: fewer
    take less memory and more time.  Returns one row per file, in order: part,
    file, n_docs, n_tokens, start (ids in the files before it).
    """
    dictionary = train_dictionary(docs, tokenizer_json, end_id)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    with store.open_output_stream(f"{root}/{hashlib.sha256(dictionary).hexdigest()}.zdict") as out:
        out.write(dictionary)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    files = stored(ordered.mapInArrow(_write_partition(folder, tokenizer_json, end_id, dictionary, cached_words),
                                      "part long, file string, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, folder: str, name: str):
        store, root = fs.FileSystem.from_uri(folder)
        self.source = store.open_input_file(f"{root}/{name}")
        size = self.source.size()
        n, self.n_null, width, index = struct.unpack(FOOTER, self.source.read_at(FOOTER_BYTES, size - FOOTER_BYTES))
        head = self.source.read_at(len(MAGIC) + 32, 0)
        if head[:len(MAGIC)] != MAGIC:
            raise ValueError(f"{name} is not a token file")
        numbers = np.frombuffer(self.source.read_at(size - FOOTER_BYTES - index, index), "<i8")
        self.doc_ids, self.counts, self.offsets = numbers[:n], numbers[n:2 * n], numbers[2 * n:]
        self.dtype = np.dtype(f"<u{width}")
        with store.open_input_stream(f"{root}/{head[len(MAGIC):].hex()}.zdict") as f:
            dictionary = f.read()
        self.frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def tokens(self, position: int) -> np.ndarray:
        """Ids of the document at ``position``; reads and unpacks only that one."""
        start, stop = self.offsets[position:position + 2]
        return np.frombuffer(self.frames.decompress(self.source.read_at(int(stop - start), int(start))), self.dtype)

    def find(self, doc_id: int) -> np.ndarray | None:
        """Ids of the first document named ``doc_id``."""
        position = self.n_null + int(np.searchsorted(self.doc_ids[self.n_null:], doc_id))
        return self.tokens(position) if position < len(self.doc_ids) and self.doc_ids[position] == doc_id else None


def _read_files(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(folder, name)
                n = len(file.counts)
                sums = [zlib.crc32(file.tokens(k).astype("<u4").tobytes()) for k in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, pa.int64(), mask=np.arange(n) < file.n_null),
                     pa.array(start + np.cumsum(file.counts) - file.counts), pa.array(file.counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def read_token_index(files: DataFrame, folder: str) -> DataFrame:
    """Reads token files back: one row per document with where its ids start and their checksum.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (CRC-32 of the ids as little-endian unsigned 32-bit integers).
    """
    spread = files.select("file", "start", "part").repartitionByRange(max(1, files.count()), "part")
    return spread.select("file", "start").mapInArrow(_read_files(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                cached_words: int = CACHED_WORDS) -> DataFrame:
    """Writes ``docs`` as token files and returns the index read back from them.

    Without a ``folder`` the files go to a new one in the shared checkpoint folder.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    return read_token_index(write_token_files(docs, folder, tokenizer_json, end_id, cached_words), folder)
