"""Token ids of texts, with a cache of the words that a worker has met.

Most words of a corpus repeat, so a text's ids are joined from cached ids of
its space-separated pieces. A piece is taken apart only where the tokenizer
itself always cuts (letters before closing punctuation) and lower-cased only
where that changes nothing else; every other piece goes through the tokenizer
whole, so the ids equal those of encoding the whole text.
"""

from __future__ import annotations

import string
import sys
from array import array

CACHED_PIECES = 600_000
_LATIN = set(map(chr, range(0x250)))  # these letters have one composed form, and lower-case the same anywhere

#: Byte-level models spell bytes as characters: printable ones as themselves, the rest from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SPELT = {b: 0x100 + i for i, b in enumerate(b for b in range(0x100) if b not in _PRINTABLE)}


class TokenIds(dict):
    """Maps a piece without spaces to its ids as little-endian unsigned 32-bit integers.

    `path` names a tokenizers file that lower-cases, drops white space and
    gives every run of letters to one byte-pair model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self[""] = b""

    def __missing__(self, piece: str) -> bytes:
        letters = piece.rstrip(string.punctuation)
        if letters.isalpha() and (letters.isascii() or _LATIN.issuperset(letters)):
            lower = letters.lower()
            if len(lower) != len(letters):  # a mark of its own appears, which may join what follows
                ids = self._encoded(piece)
            elif len(letters) < len(piece):
                ids = self[letters] + self[piece[len(letters):]]
            elif lower != piece:
                ids = self[lower]
            else:
                spelt = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_SPELT)
                ids = _packed([t.id for t in self.model.tokenize(spelt)])
        else:
            ids = self._encoded(piece)
        self[piece] = ids
        return ids

    def _encoded(self, piece: str) -> bytes:
        return _packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def of(self, text: str | None) -> bytes:
        """The whole text's ids; null counts as empty."""
        if not text:
            return b""
        if len(self) > CACHED_PIECES:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()
