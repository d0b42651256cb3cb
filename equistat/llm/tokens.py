r"""Token ids of whole texts, packed as little-endian unsigned integers.

Byte-level and word-level BPE tokenizers first split a text into runs of white
space, letters, digits and other characters, and no token crosses such a split.
A text's ids are therefore those of its pieces, one after the other.  Pieces
repeat: a table of those already seen answers most of them, and the tokenizers
library encodes the rest.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Unicode white space, as the tokenizers' split patterns see it.
_WHITE = r"\t-\r \x85\xa0  -     　"
#: A word before white space, comma or full stop; those two before white space;
#: else whatever stands up to the next white space.
_WORD = rf"[^\W\d_]+(?=[{_WHITE}.,])|[.,]+(?=[{_WHITE}])|[^{_WHITE}]+"
_SPACED_WORD = rf"[{_WHITE}]*(?:{_WORD})|[{_WHITE}]+"
#: Remembered pieces take about 200 bytes each.
_KEPT_PIECES = 1_000_000


class Encoder:
    """Encodes texts with a tokenizer given as the text of its JSON file."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.spaces_count = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.split = re.compile(_SPACED_WORD if self.spaces_count else _WORD).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Plain words are encoded as one text, in which each is a word of its own."""
        if self.spaces_count:
            plain = [p for p in pieces if p[0] == " " and p[1:].isalpha()]
        else:
            plain = [p for p in pieces if p.isalpha()]
        if plain:
            whole = self.tokenizer.encode(("" if self.spaces_count else " ").join(plain), add_special_tokens=False)
            words = np.array(whole.word_ids, float)
            first = np.flatnonzero(np.diff(words, prepend=-1))
            if len(first) == len(plain):
                packed, width = np.array(whole.ids, self.dtype).tobytes(), self.dtype.itemsize
                ends = [*(first[1:] * width).tolist(), len(packed)]
                self.known.update(zip(plain, map(packed.__getitem__, map(slice, (first * width).tolist(), ends)), strict=True))
                pieces = list(set(pieces).difference(plain))
        for piece, found in zip(pieces, self.tokenizer.encode_batch(pieces, add_special_tokens=False), strict=True):
            self.known[piece] = np.array(found.ids, self.dtype).tobytes()

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """The ids of each text with the id ``end`` appended; null counts as empty."""
        last = np.array([end], self.dtype).tobytes()
        if len(self.known) > _KEPT_PIECES:
            self.known.clear()
        split = [self.split(text or "") for text in texts]
        missing: set[str] = set()
        for pieces in split:
            missing.update(pieces)
        missing.difference_update(self.known.keys() & missing)
        if missing:
            self._learn(list(missing))
        return [b"".join(map(self.known.__getitem__, pieces)) + last for pieces in split]


@lru_cache(maxsize=4)
def encoder(definition: str) -> Encoder:
    """The process's own encoder, so that its tasks share the pieces seen before."""
    return Encoder(definition)
