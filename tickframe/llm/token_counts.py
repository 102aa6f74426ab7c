"""Exact token counts of every prefix of a text, for a vocabulary with word ends.

A word's prefixes are solved by dynamic programming. The tokens of a prefix are
those of a shorter prefix plus one last token. Exactly one token that ends at
the prefix is compatible with the last token before it: the two stay apart when
their joined text is encoded. So each prefix stores its last token and a count,
and the counts answer truncation and budget questions without encoding again.
"""

from __future__ import annotations

import json
import unicodedata
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from tickframe.llm.bpe import byte_alphabet, merge
from tickframe.llm.common import Remembered, append_columns, held

# Split pattern of the vocabulary; text between matches is dropped.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Stands for the word end after a word's last byte.
END = "\ue000"


class PrefixCounter:
    """Token counts of prefixes under one vocabulary file.

    Counts of frequent words, and of chunks of text between single spaces, are
    remembered up to a limit.
    """

    def __init__(self, spec: str, memory: int = 250_000) -> None:
        data = json.loads(spec)
        suffix = data["model"]["end_of_word_suffix"]
        mark = lambda token: token[:-len(suffix)] + END if token.endswith(suffix) else token
        self.tokens = {mark(token) for token in data["model"]["vocab"]}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
        self.rank = {mark(a + b): i for i, (a, b) in enumerate(pairs)}
        self.longest = max(map(len, self.tokens))
        self.bytes = {b: c for c, b in byte_alphabet().items()}
        self.special = [t["content"] for t in data["added_tokens"]]
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(WORDS)
        self.apart = Remembered(self.stay_apart, memory)
        self.known = Remembered(self.word_count, memory)
        self.chunks = Remembered(self.chunk_count, memory, recurring=True)

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two adjacent tokens stay as they are when their joined text is encoded."""
        left, right = pair
        joined = left + right
        cuts = list(range(len(joined) + 1))
        if joined[-1] == END:
            del cuts[-2]
        return merge(joined, cuts, self.rank) == [0, len(left), len(joined)]

    def table(self, word: str) -> tuple[list[str], list[int]]:
        """Last token and token count of each prefix of a word that goes on after it."""
        tokens, apart, longest = self.tokens, self.apart, self.longest
        last, count = [""], [0]
        for n in range(1, len(word) + 1):
            for start in range(n - longest if n > longest else 0, n):
                token = word[start:n]
                if token in tokens and (not start or apart[last[start], token]):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        return last, count

    def ended(self, word: str, n: int, last: list[str], count: list[int]) -> int:
        """Tokens of the first ``n`` bytes of a word when the word ends there."""
        for start in range(max(0, n - self.longest), n):
            token = word[start:n] + END
            if token in self.tokens and (not start or self.apart[last[start], token]):
                return count[start] + 1
        raise ValueError(f"no token ends {word[:n]!r}")

    def word_counts(self, word: str) -> list[int]:
        """Tokens of each prefix of a word, in bytes, as if the word ended there; entry 0 is 0."""
        table = self.table(word)
        return [0] + [self.ended(word, n, *table) for n in range(1, len(word) + 1)]

    def word_count(self, word: str) -> int:
        """Tokens of a whole word."""
        return 1 if word + END in self.tokens else self.ended(word, len(word), *self.table(word[:-1]))

    def split(self, text: str) -> list[str | None]:
        """Words of a text in byte characters; None stands for a special string."""
        words: list[str | None] = []
        for part in self.marks.split(text):
            if part in self.special:
                words.append(None)
                continue
            part = unicodedata.normalize("NFC", part)
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            words += ["".join(map(self.bytes.__getitem__, w.encode())) for w in self.words.findall(part)]
        return words

    def chunk_count(self, chunk: str) -> int:
        """Tokens of a text between single spaces."""
        return sum(1 if w is None else self.known[w] for w in self.split(chunk))

    def count(self, text: str) -> int:
        """Tokens of the text."""
        return sum(map(self.chunks.__getitem__, text.split(" ")))

    def prefix_counts(self, text: str) -> list[int]:
        """Token count of the text up to the end of each chunk between single spaces."""
        return list(accumulate(map(self.chunks.__getitem__, text.split(" "))))

    def character_counts(self, text: str) -> list[int]:
        """Token count of the first n characters of ``composed(text)``, for every n from 0."""
        counts, last = [0], ""
        for part in self.marks.split(text):
            if part in self.special:  # cut short it is ordinary text, which may go on with the word before it
                before = counts[-1] - self.chunk_count(last)
                counts += [before + self.chunk_count(last + part[:n]) for n in range(1, len(part))] + [counts[-1] + 1]
                last = ""
                continue
            lowered = [*map(str.lower, unicodedata.normalize("NFC", part))]
            joined, last = "".join(lowered), ""
            at = [counts[-1]]
            for match in self.words.finditer(joined):
                last = match[0]
                at += [at[-1]] * (match.start() + 1 - len(at))
                if last[0] == "'" and last[1:].isalpha():  # cut short, an ending such as 're is two words
                    inside = [self.chunk_count(last[:n]) for n in range(1, len(last) + 1)]
                else:
                    by_byte = self.word_counts("".join(map(self.bytes.__getitem__, last.encode())))
                    inside = [by_byte[end] for end in accumulate(len(c.encode()) for c in last)]
                start = at[-1]
                at += [start + n for n in inside]
            at += [at[-1]] * (len(joined) + 1 - len(at))
            last = last if joined.endswith(last) else ""
            counts += [at[end] for end in accumulate(map(len, lowered))]
        return counts

    def composed(self, text: str) -> str:
        """The text as the vocabulary sees it, with accents joined to their letters."""
        return "".join(p if p in self.special else unicodedata.normalize("NFC", p) for p in self.marks.split(text))

    def fit(self, text: str, budget: int) -> str:
        """The longest start of the text that has at most ``budget`` tokens; it may end inside a word.

        A single space before the cut is dropped, and the piece that is cut comes
        back in its composed form. Counts at spaces only grow, so just the first
        piece that exceeds the budget needs a count at every character.
        """
        counts, chunks = self.prefix_counts(text), text.split(" ")
        kept = bisect_right(counts, budget)
        if kept == len(chunks):
            return text
        left = budget - (counts[kept - 1] if kept else 0)
        end = max((n for n, count in enumerate(self.character_counts(chunks[kept])) if count <= left), default=0)
        return " ".join(chunks[:kept] + [self.composed(chunks[kept])[:end]] * (end > 0))


def counter(spec: str) -> PrefixCounter:
    """The worker's counter for a vocabulary, kept between tasks."""
    return held(("counter", spec), lambda: PrefixCounter(spec))


def count_tokens(df: DataFrame, spec: str, text: str = "text", prefixes: bool = False) -> DataFrame:
    """Add ``n_tokens``, the exact token count of each text.

    With ``prefixes``, also add ``prefix_tokens``: the count up to the end of
    each piece between single spaces. A NULL or empty text has 0 tokens.
    Columns named like the new ones are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)
    fields = [StructField("n_tokens", LongType())]
    fields += [StructField("prefix_tokens", ArrayType(IntegerType()))] * prefixes

    def make():
        counts = counter(shared.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            if not prefixes:
                return [pa.array([counts.count(t) if t else 0 for t in texts.to_pylist()], pa.int64())]
            tables = [counts.prefix_counts(t) if t else [] for t in texts.to_pylist()]
            return [pa.array([t[-1] if t else 0 for t in tables], pa.int64()), pa.array(tables, pa.list_(pa.int32()))]

        return compute

    return append_columns(df, [text], fields, make)


def truncate_texts(df: DataFrame, spec: str, budget: int, text: str = "text") -> DataFrame:
    """Add ``fitted_text``, the longest start of each text that has at most ``budget`` tokens.

    A NULL text counts as empty. A column named ``fitted_text`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def make():
        counts = counter(shared.value)
        return lambda texts: [pa.array([counts.fit(t or "", budget) for t in texts.to_pylist()], pa.string())]

    return append_columns(df, [text], [StructField("fitted_text", StringType())], make)
