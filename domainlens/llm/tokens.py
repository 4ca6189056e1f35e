"""Token ids of whole texts with a stored tokenizer.

Byte-pair encoding never merges across the pieces that a tokenizer's split
pattern makes, and such a piece is white space, or has none but one leading space.
So a text's ids are the ids of its words, one after another, and a word that a
task has met before is a dictionary lookup.  A word's value is its ids as
little-endian 32-bit integers, ready to be joined and written.
"""

from __future__ import annotations

import os
import re
from struct import pack as _pack

from tokenizers import Tokenizer

END_ID = 2
CACHE_WORDS = 1_000_000
_END = END_ID.to_bytes(4, "little")

# The printable characters that byte-level vocabularies use for the 256 bytes:
# printable Latin-1 stands for itself, the rest is shifted behind 255.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SHIFTED = {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
_SPACE = chr(_SHIFTED[32])
# White space as the split patterns see it (Python's own class has more).
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# One run of Latin letters, then marks that the patterns keep in one piece.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?)]*)").fullmatch


class TextEncoder(dict):
    """Encodes whole texts; as a dictionary, words to their ids' bytes."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        self.tokenizer = Tokenizer.from_file(path)
        self._marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._split = re.compile("(" + "|".join(map(re.escape, sorted(self._marks, key=len, reverse=True))) + ")").split
        self.drops_space = self.tokenizer.encode("a b", add_special_tokens=False).ids == [
            *self.tokenizer.encode("a", add_special_tokens=False).ids,
            *self.tokenizer.encode("b", add_special_tokens=False).ids]
        self._words = re.compile(f"[^{_WHITE}]+" if self.drops_space else
                                 f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+").findall
        self._piece = self.tokenizer.model.tokenize
        self.limit = CACHE_WORDS  # words held; a million take about 300 MB

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN(word)
        if plain:
            ids = []
            for piece in plain.groups():
                if piece:
                    if self.drops_space:
                        piece = piece.lower()
                    piece = (piece.replace(" ", _SPACE) if piece.isascii() else
                             piece.encode().decode("latin-1").translate(_SHIFTED))
                    ids += [t.id for t in self._piece(piece)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = self[word] = _pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit integers, closed by the
        end id.  NULL counts as an empty text; a special token in the text has
        its own id."""
        if len(self) > self.limit:
            self.clear()
        text = text or ""
        if any(mark in text for mark in self._marks):
            words = [w for k, part in enumerate(self._split(text)) for w in ([part] if k % 2 else self._words(part))]
        else:
            words = self._words(text)
        return b"".join([*map(self.__getitem__, words), _END])


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept for later tasks of the process."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
