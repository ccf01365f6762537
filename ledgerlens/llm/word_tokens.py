"""Token ids of whole texts, word by word with a memory of the words seen."""

from __future__ import annotations

import unicodedata
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# Characters of words that one encoder remembers before it starts anew. Long stretches
# rarely come again: where no spaces are written, they are whole sentences.
MAX_REMEMBERED_CHARS = 8_000_000
MAX_WORD_CHARS = 32


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte: printable ones for themselves, the
    others, in order, for the characters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Words(dict):
    """Ids of each word, as bytes; a word is encoded when it is first asked for.

    Words of letters only go straight to the tokenizer's model; everything else takes
    its full path.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer, self._model, self._letters = tokenizer, tokenizer.model, _byte_letters()
        self._chars = 0

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and word.islower() and (word.isascii() or unicodedata.is_normalized("NFC", word)):
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self._letters)
            ids = array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= MAX_WORD_CHARS:
            if self._chars > MAX_REMEMBERED_CHARS:
                self.clear()
                self._chars = 0
            self[word] = ids
            self._chars += len(word)
        return ids


class WordEncoder:
    """Encodes texts with a lower-casing, byte-level tokenizer that drops white space.

    Such a tokenizer never joins text across a space or a line break, so each stretch
    between them is encoded alone and looked up when it comes again. With
    ``plain_specials``, a special token's string in a text is ordinary text.
    """

    def __init__(self, tokenizer: str, plain_specials: bool = False) -> None:
        library = Tokenizer.from_str(tokenizer)
        library.encode_special_tokens = plain_specials
        self._words = _Words(library)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        # Lower case at once, but for letters whose lower case depends on their
        # neighbours or has several characters, and for special tokens.
        if not ("<|" in text or "\u03a3" in text or "\u0130" in text):
            text = text.lower()
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str, plain_specials: bool = False) -> WordEncoder:
    """The encoder of this Python process, so that tasks share the words it has seen."""
    return WordEncoder(tokenizer, plain_specials)
