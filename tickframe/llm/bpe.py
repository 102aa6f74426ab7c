"""Byte-pair encoding of whole texts, and decoding back.

A text falls into words by the vocabulary's split pattern. Each word keeps a
contiguous array of its parts and the merge rank of every adjacent pair of
parts. The lowest rank is looked up by scanning the array, its boundary is
deleted, and the two ranks beside it are refreshed. New words of equal length go
through these steps together. Long words use a heap in place of the scan, with the
same result.
"""

from __future__ import annotations

import heapq
import json
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField

from tickframe.llm.common import Remembered, append_columns, held

NO_RANK = 1 << 60

# Words with more parts than this use the heap.
SHORT = 64

# Split pattern of byte-level vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """Printable character of each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def merge(word, cuts: list[int], rank: dict) -> list[int]:
    """Boundaries of the word's tokens, from the boundaries of its smallest parts."""
    if len(cuts) > SHORT:
        return merge_long(word, cuts, rank)
    get = rank.get
    near = [get(word[a:b], NO_RANK) for a, b in zip(cuts, cuts[2:])]
    while near:
        low = min(near)
        if low == NO_RANK:
            break
        i = near.index(low)
        del cuts[i + 1], near[i]
        if i:
            near[i - 1] = get(word[cuts[i - 1]:cuts[i + 1]], NO_RANK)
        if i < len(near):
            near[i] = get(word[cuts[i]:cuts[i + 2]], NO_RANK)
    return cuts


def merge_long(word, cuts: list[int], rank: dict) -> list[int]:
    """The same boundaries in n log n steps: a linked list of parts and a heap of ranks."""
    n = len(cuts) - 1
    after, before = list(range(1, n + 2)), list(range(-1, n))
    alive = [True] * n + [False]
    heap = []

    def push(i: int) -> None:
        j = after[i]
        if j < n and (r := rank.get(word[cuts[i]:cuts[after[j]]])) is not None:
            heapq.heappush(heap, (r, i, after[j]))

    for i in range(n - 1):
        push(i)
    while heap:
        _, i, end = heapq.heappop(heap)
        if not alive[i] or after[i] >= n or after[after[i]] != end:
            continue
        alive[after[i]] = False
        after[i] = end
        if end < n:
            before[end] = i
        push(i)
        if before[i] >= 0:
            push(before[i])
    return [cuts[i] for i in range(n) if alive[i]] + [cuts[n]]


class PairRanks:
    """Merge ranks of adjacent token ids, and the id that each merge gives."""

    def __init__(self, pairs: list[tuple[int, int, int]]) -> None:
        table = np.array(pairs, dtype=np.int64).reshape(-1, 3)
        keys = (table[:, 0] << 32) + table[:, 1]
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.order], table[:, 2]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(left.shape, NO_RANK)
        key = (left << 32) + right
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.order[place], NO_RANK)

    def merge_all(self, parts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Token ids of equally long words, given the ids of their bytes, one row each.

        The result lists row numbers with their ids, by the number of tokens. Every
        step takes one boundary out of each word that still has a merge.
        """
        rows, near, done = np.arange(len(parts)), self.rank(parts[:, :-1], parts[:, 1:]), []
        while near.shape[1] and len(rows):
            at = near.argmin(1)
            low = near[np.arange(len(rows)), at]
            open_ = low < NO_RANK
            if not open_.all():
                done.append((rows[~open_], parts[~open_]))
                rows, parts, near, at, low = rows[open_], parts[open_], near[open_], at[open_], low[open_]
            every, columns = np.arange(len(rows)), np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, columns + (columns > at[:, None]), 1)
            parts[every, at] = self.merged[low]
            near = np.take_along_axis(near, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
            for place in (at - 1, at):
                some = np.flatnonzero((place >= 0) & (place < near.shape[1]))
                near[some, place[some]] = self.rank(parts[some, place[some]], parts[some, place[some] + 1])
        return done + [(rows, parts)] * bool(len(rows))


class Encoder:
    """Encodes texts with one byte-level vocabulary file.

    Ids of frequent words, and of chunks of text between single spaces, are
    remembered up to a limit.
    """

    def __init__(self, spec: str, memory: int = 250_000) -> None:
        data = json.loads(spec)
        alphabet = byte_alphabet()
        vocabulary = data["model"]["vocab"]
        in_bytes = {token: bytes(alphabet[c] for c in token) for token in vocabulary}
        self.ids = {in_bytes[token]: i for token, i in vocabulary.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.pairs = PairRanks([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)])
        self.rank = {in_bytes[a + b]: i for i, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in self.ids.items():
            self.tokens[i] = token
        for text, i in self.special.items():
            self.tokens[i] = text.encode()
        self.words = regex.compile(WORDS)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.mark_texts = tuple(self.special)
        self.spaced = regex.compile(r" (?:\s|$)")
        self.cut = regex.compile(r" (?=\S)")
        self.known = Remembered(self.word, 2 * memory)
        self.chunks = Remembered(lambda chunk: self.plain(" " + chunk), memory, recurring=True)

    def word(self, word: str) -> bytes:
        """Ids, four bytes each, of one word."""
        word = word.encode()
        if (whole := self.ids.get(word)) is not None:
            return whole.to_bytes(4, "little")
        cuts = merge(word, list(range(len(word) + 1)), self.rank)
        return array("I", [self.ids[word[a:b]] for a, b in zip(cuts, cuts[1:])]).tobytes()

    def new_words(self, words: list[str]) -> list[bytes]:
        """Ids, four bytes each, of many distinct words."""
        found: list[bytes] = [b""] * len(words)
        alike: dict[int, list[int]] = {}
        coded = [word.encode() for word in words]
        for i, word in enumerate(coded):
            if (whole := self.ids.get(word)) is not None:
                found[i] = whole.to_bytes(4, "little")
            elif len(word) > SHORT:
                found[i] = self.word(words[i])
            else:
                alike.setdefault(len(word), []).append(i)
        for size, places in alike.items():
            parts = self.bytes[np.frombuffer(b"".join([coded[i] for i in places]), dtype=np.uint8)].reshape(-1, size)
            for rows, ids in self.pairs.merge_all(parts):
                data, step = ids.astype("<u4").tobytes(), 4 * ids.shape[1]
                for k, row in enumerate(rows.tolist()):
                    found[places[row]] = data[k * step:(k + 1) * step]
        return found

    def new_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids, four bytes each, of many distinct chunks that follow a space.

        Chunks without a space inside are split together: each starts at a word that
        begins with a space.
        """
        words = self.words.findall("".join([" " + chunk for chunk in chunks if " " not in chunk]))
        known = self.known.of(set(words), self.new_words)
        ids = list(map(known.__getitem__, words))
        starts = [i for i, word in enumerate(words) if word[0] == " "] + [len(words)]
        made = (ids[a] if b == a + 1 else b"".join(ids[a:b]) for a, b in zip(starts, starts[1:]))
        return [self.plain(" " + chunk) if " " in chunk else next(made) for chunk in chunks]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; new words of all texts are merged together."""
        cut = [None if any(mark in text for mark in self.mark_texts) else self.split(text) for text in texts]
        known = self.chunks.of(set(chain.from_iterable(chunks[1:] for chunks in cut if chunks)), self.new_chunks)
        return [self.encode(text) if chunks is None else self.plain(chunks[0]) + b"".join(map(known.__getitem__, chunks[1:]))
                for text, chunks in zip(texts, cut)]

    def plain(self, text: str) -> bytes:
        """Ids, four bytes each, of a text whose words are all cut by the pattern."""
        return b"".join(map(self.known.__getitem__, self.words.findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        if any(mark in text for mark in self.mark_texts):
            return b"".join(array("I", [self.special[part]]).tobytes() if part in self.special else self.segment(part)
                            for part in self.marks.split(text) if part)
        return self.segment(text)

    def split(self, text: str) -> list[str]:
        """Chunks of a text without special strings.

        A word never holds a space that a non-space follows, except as its
        first character, so the text may be cut before each such space.
        """
        return self.cut.split(text) if self.spaced.search(text) else text.split(" ")

    def segment(self, text: str) -> bytes:
        """Ids of a text without special strings."""
        chunks = self.split(text)
        return self.plain(chunks[0]) + b"".join(map(self.chunks.__getitem__, chunks[1:]))

    def decode(self, ids: bytes) -> str:
        """Text of the ids; special tokens give their strings."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def encoder(spec: str) -> Encoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    return held(("encoder", spec), lambda: Encoder(spec))


def read_spec(path: str) -> str:
    """Content of a tokenizer file; jobs send it to executors, which need not see the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(df: DataFrame, spec: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``token_ids``, the ids of each text as little-endian unsigned 32-bit integers.

    With ``decoded``, also add ``decoded_text``, decoded from those ids. A NULL
    text counts as empty, and an empty text has no ids. The other columns stay;
    columns named like the new ones are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)
    fields = [StructField("token_ids", BinaryType())] + [StructField("decoded_text", StringType())] * decoded

    def make():
        bpe = encoder(shared.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids = bpe.encode_all([t or "" for t in texts.to_pylist()])
            made = [pa.array(ids, pa.binary())]
            return made + [pa.array([bpe.decode(x) for x in ids], pa.string())] if decoded else made

        return compute

    return append_columns(df, [text], fields, make)


def token_list(ids: bytes) -> list[int]:
    """The ids of a ``token_ids`` value as integers."""
    return np.frombuffer(ids, "<u4").tolist()
