"""Token ids of whole texts, looked up word by word.

The word vocabulary's tokenizer never lets a token span white space, so the
ids of a text are those of its words in order. Words repeat far more often
than texts do: each worker encodes a word once and then looks it up.
"""

from __future__ import annotations

import re
import sys
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# Words remembered by one worker, about 200 bytes each; beyond it the memory starts anew.
MEMORY_WORDS = 1_000_000
# Separators for str.split() that the tokenizer takes for characters of a word.
ODD_SEPARATORS = re.compile("[\x1c-\x1f]")
CLOSING = ".,;:!?*$#%&|)(\"-"
LAST_LATIN = "ɏ"


def byte_letters() -> dict[int, int]:
    """Letters by which byte-level vocabularies write the 256 bytes: visible ones as they are, others from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 0x100 + i for i, b in enumerate(hidden)}


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class WordTokens(dict):
    """Word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.largest = max(self.tokenizer.get_vocab().values(), default=0)
        self.letters = byte_letters()

    def library(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY_WORDS:
            self.clear()
        core = word.rstrip(CLOSING)
        lower = core.lower()
        if not lower.isalpha() or not core.isascii() and max(core) > LAST_LATIN:
            ids = self.library(word)
        elif lower != word:
            ids = self[lower] + (self[word[len(core) :]] if core != word else b"")
        else:  # one run of composed letters: only the merges are left to do
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = packed([t.id for t in self.model.tokenize(spelled)])
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null counts as empty."""
        if not text:
            return b""
        if ODD_SEPARATORS.search(text):
            return self.library(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The worker's tokenizer; ``path`` is read where the task runs."""
    return WordTokens(path)
