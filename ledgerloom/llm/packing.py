"""Packing tokenised documents into training sequences by sum-of-squares placement.

Every task keeps the open (partly filled) sequences and an array of how many of
them stand at each fill level. A document goes to the fill level, or to a new
sequence, that leaves the sum of the squared counts smallest, so no level
piles up and later documents find a fitting gap. A document longer than a
sequence first fills whole sequences; what remains is placed like any other.
When too many sequences are open, and at a task's end, their pieces are strung
together and cut anew, the last stretch at powers of two, which need no padding.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import span_hashes, text_slices, word_bounds

SEQUENCE_TOKENS = 4096
MAX_OPEN = 1024
KNOWN_WORDS = 500_000
KNOWN_PIECES = 100_000
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long")


class WordTokenizer:
    """Token ids of words, for a tokenizer whose tokens never span white space.

    Each distinct word is encoded once and remembered. Plain Latin words and the
    ASCII signs after them skip the normaliser and splitter, which leave them as
    they are but for case, and go to the merge model at once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_chars = {code: as_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.forget()

    def forget(self) -> None:
        """Start anew. Known words are hashes in order, each with where its ids are and how many."""
        self.words = np.zeros(0, np.uint64)
        self.begins = self.counts = np.zeros(0, np.int64)
        self.flat, self.used = np.zeros(4096, np.uint32), 0
        self.pieces: dict[str, list[int]] = {}

    def _plain(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            given = piece if piece.isascii() else piece.translate(self.byte_chars)
            ids = self.pieces[piece] = [token.id for token in self.tokenizer.model.tokenize(given)]
        return ids

    def _ids(self, word: str) -> list[int]:
        if plain := PLAIN_WORD.fullmatch(word):
            ids = self._plain(plain[1].lower())
            return ids + self._plain(plain[2]) if plain[2] else ids
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, places: np.ndarray, keys: np.ndarray, words: list[str]) -> None:
        """Add words whose hashes are in order and belong at ``places`` among the known ones."""
        if len(self.pieces) > KNOWN_PIECES:
            self.pieces = {}
        found = [self._ids(word) for word in words]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        size = self.used + int(counts.sum())
        if size > len(self.flat):
            self.flat = np.append(self.flat, np.zeros(size, np.uint32))
        self.flat[self.used : size] = np.fromiter((i for one in found for i in one), np.uint32, size - self.used)
        self.words = np.insert(self.words, places, keys)
        self.begins = np.insert(self.begins, places, self.used + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, places, counts)
        self.used = size

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and where each word's ids start (one more at the end)."""
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        places = np.searchsorted(self.words, keys)
        new = np.flatnonzero(np.append(self.words, np.uint64(0))[places] != keys)
        new = np.union1d(new, np.flatnonzero(places == len(self.words)))
        if len(new):
            text = data.tobytes()
            at = first[new]
            self._learn(places[new], keys[new], [text[a:b].decode("utf-8", "replace")
                                                 for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            places = np.searchsorted(self.words, keys)
        rows = places[which]
        counts = self.counts[rows]
        offsets = np.concatenate([[0], np.cumsum(counts)])
        return self.flat[np.repeat(self.begins[rows] - offsets[:-1], counts) + np.arange(offsets[-1])], offsets


def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, with the words it learned in earlier tasks.

    Functions sent to executors come with fresh module variables in every task; only loaded modules outlast it.
    """
    kept = sys.modules.setdefault("word_tokenizer_of_worker", ModuleType("word_tokenizer_of_worker"))
    if getattr(kept, "definition", None) != definition:
        kept.definition, kept.tokenizer = definition, WordTokenizer(definition)
    return kept.tokenizer


class OpenSequences:
    """The open sequences of one task and the level array that decides where a piece goes."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.levels = np.zeros(capacity + 1, np.int64)
        self.at_level: dict[int, list[list[tuple]]] = {}
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        """Emit a finished sequence: (doc_id, start, length, ids, doc_tokens, sequence_id, offset, sequence_length)."""
        offset, total = 0, sum(len(piece[2]) for piece in pieces)
        for doc_id, start, ids, doc_tokens in pieces:
            self.done.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_id, offset, total))
            offset += len(ids)
        self.next_id += 1

    def place(self, piece: tuple) -> None:
        size = len(piece[2])
        if size == self.capacity:
            return self.close([piece])
        levels = np.flatnonzero(self.levels[1 : self.capacity - size + 1]) + 1
        best, pieces = 0, []
        if len(levels):
            # Growth of the sum of squares, for each open level and for a new sequence.
            after = levels + size
            grown = 2 * (np.where(after < self.capacity, self.levels[after] + 1, 0) - self.levels[levels])
            grown += (after == self.capacity)
            k = int(np.argmin(grown))
            if grown[k] <= 2 * self.levels[size] + 1:
                best = int(levels[k])
                pieces = self.at_level[best].pop()
                self.levels[best] -= 1
        pieces.append(piece)
        if best + size == self.capacity:
            self.close(pieces)
        else:
            self.levels[best + size] += 1
            self.at_level.setdefault(best + size, []).append(pieces)
            if self.levels.sum() > MAX_OPEN:
                self.recut(last=False)

    def recut(self, last: bool) -> None:
        """String the pieces of all open sequences together and cut them into full sequences."""
        pieces = [piece for level in sorted(self.at_level) for one in self.at_level[level] for piece in one]
        self.at_level, self.levels[:] = {}, 0
        left = sum(len(piece[2]) for piece in pieces)
        limit, current, filled = self.capacity, [], 0
        for doc_id, start, ids, doc_tokens in pieces:
            while len(ids):
                if not current:
                    limit = self.capacity if left >= self.capacity or not last else 1 << (left.bit_length() - 1)
                part, ids = ids[: limit - filled], ids[limit - filled :]
                current.append((doc_id, start, part, doc_tokens))
                start, filled, left = start + len(part), filled + len(part), left - len(part)
                if filled == limit:
                    self.close(current)
                    current, filled = [], 0
        if current:
            self.levels[filled] = 1
            self.at_level[filled] = [current]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = SEQUENCE_TOKENS,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``capacity`` tokens.

    Each row of ``docs`` is one document: the ids of its whole text (null:
    none), then ``end_id``. One row per piece: doc_id, start (ids of the
    document before the piece), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id, offset in the sequence and the sequence's length.
    Documents are packed where they are read, without a shuffle; rows that
    repeat an id are packed as documents of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("sequence_length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_tokenizer(definition)
        open_ = OpenSequences(capacity, TaskContext.get().partitionId() << 36)

        def emit() -> pa.RecordBatch:
            rows, open_.done = open_.done, []
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for lo, hi, data, offsets in text_slices(batch.column(1)):
                starts, ends, firsts = word_bounds(data, offsets)
                ids, begins = words.encode(data, starts, ends)
                for row, (a, b) in enumerate(zip(begins[firsts[:-1]].tolist(), begins[firsts[1:]].tolist()), lo):
                    one = np.append(ids[a:b], np.uint32(end_id))
                    for start in range(0, len(one), capacity):
                        open_.place((doc_ids[row], start, one[start : start + capacity], len(one)))
                if open_.done:
                    yield emit()
        open_.recut(last=True)
        if open_.done:
            yield emit()
        # The worker lives on for tasks of other steps, which need the room.
        pa.default_memory_pool().release_unused()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(run, PIECES)
