"""Token ids of whole texts by the tiktoken library, for operators that need ids but not the encoder's own workings."""

from __future__ import annotations

import json
from functools import cached_property

import tiktoken

from tickframe.llm.bpe import WORDS, Encoder, byte_alphabet
from tickframe.llm.common import held


class LibraryEncoder:
    """Encodes texts with one byte-level vocabulary file.

    The library merges the pair whose joined token has the lowest id, so it fits
    only vocabularies that number tokens in the order of their merges. The
    package's own encoder takes the others.
    """

    def __init__(self, spec: str) -> None:
        data = json.loads(spec)
        self.spec, vocabulary, alphabet = spec, data["model"]["vocab"], byte_alphabet()
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in data["model"]["merges"]]
        self.ordered = all(a < b for a, b in zip(merged, merged[1:]))
        self.library = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def own(self) -> Encoder:
        return Encoder(self.spec)

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        if self.ordered:
            try:
                return self.library.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
            except ValueError:  # white space over about a million characters exceeds the library's stack
                pass
        return self.own.encode(text)


def library_encoder(spec: str) -> LibraryEncoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    return held(("library encoder", spec), lambda: LibraryEncoder(spec))
