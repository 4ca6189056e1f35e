"""Byte-pair encoding of many words at once, and the way back.

The words that a slice of documents brings in for the first time lie in one flat
array of symbols.  A round looks up the merge of every pair of neighbours by binary
search in the sorted pair keys, and each word applies its earliest merge, wherever
it occurs in the word.  Words without a merge left leave the array, so the rounds
get shorter; their number follows the longest merge history of a word, not the
number of words.  A very long word applies all merges that are the earliest as far
around as a token can reach, since no other merge can get in their way.  Ids are
little-endian 32-bit integers throughout.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHE_WORDS = 500_000
SLICE_CHARS = 1 << 20
NO_MERGE = np.iinfo(np.int32).max
# White space as the split pattern sees it (Python's own class has more).
WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                          0x205F, 0x3000]))
# What the split pattern makes of lower-cased printable ASCII.
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9 ]+| ").findall
_PLAIN = re.compile(r"[!-~]+").fullmatch


def nearest_minimum(x: np.ndarray, reach: int) -> np.ndarray:
    """The smallest value at most ``reach`` places away, for every place."""
    low, width = np.pad(x, reach, constant_values=NO_MERGE), 1
    while width < 2 * reach + 1:
        step = min(width, 2 * reach + 1 - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    return low


class MergeEncoder:
    """Encodes and decodes with a stored vocabulary whose words carry an end mark
    and whose merges build on earlier ones, as trained files have them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        model, self._library = stored["model"], Tokenizer.from_file(path)
        if stored["decoder"] or not model["end_of_word_suffix"] or any(t["normalized"] for t in stored["added_tokens"]):
            raise ValueError(f"{path} is not a vocabulary of words with end marks")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self._fixed = {text: np.array([k], "<u4").tobytes() for text, k in special.items()}
        self._words = re.compile(f"[^{WHITE}]+").findall
        self._ids = dict(self._fixed)
        self.tokens = [""] * (1 + max([*vocabulary.values(), *special.values()]))
        for text, k in (vocabulary | special).items():
            self.tokens[k] = text

        # Single symbols by code point, inside a piece and at its end.
        self._symbol = np.zeros((2, 1 + max(ord(c) for c in vocabulary if len(c) == 1)), np.int64)
        for c in (c for c in vocabulary if len(c) == 1):
            self._symbol[:, ord(c)] = vocabulary[c], vocabulary[c + end]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, made = (np.array([vocabulary[t] for t in column], np.int64) for column in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        first = np.full(len(self.tokens), -1)
        first[made[::-1]] = np.arange(len(made))[::-1]
        if (np.maximum(first[left], first[right]) >= np.arange(len(made))).any() or len(np.unique(made)) < len(made):
            raise ValueError(f"the merges of {path} don't build on earlier ones")
        self._width = len(self.tokens)
        self._reach = max(len(t.removesuffix(end)) for t in vocabulary)
        keys = left * self._width + right
        self._rank = np.argsort(keys).astype(np.int32)
        self._keys, self._made = np.append(keys[self._rank], np.iinfo(np.int64).max), made

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the order of merges."""
        wanted = left * self._width + right
        at = np.searchsorted(self._keys, wanted)
        found = self._keys[at] == wanted
        ranks = np.full(len(wanted), NO_MERGE, np.int32)
        ranks[found] = self._rank[at[found]]
        return ranks

    def merge(self, symbols: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All merges of the pieces whose symbols lie one after another;
        ``piece`` numbers them in rising order.  Returns the ids and their pieces."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbols), NO_MERGE, np.int32)  # of a symbol with the next one
        inner = np.flatnonzero(piece[:-1] == piece[1:])
        rank[inner] = self._merge_of(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            sizes = np.diff(np.append(starts, len(piece)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            far = np.repeat(sizes > 8 * self._reach, sizes)
            live = best < NO_MERGE
            if not live.all():
                done.append((symbols[~live], piece[~live]))
                symbols, piece, rank, best, far = (x[live] for x in (symbols, piece, rank, best, far))
                if not len(symbols):
                    break
            if far.any():
                best[far] = nearest_minimum(rank, self._reach)[far]
            hit = np.flatnonzero((rank == best) & (rank < NO_MERGE))
            # In a run such as "aaa" every other pair merges, from its very first.
            run = np.flatnonzero(np.append(True, np.diff(hit) != 1))
            inside = (hit[run] > 0) & (rank[hit[run] - 1] == rank[hit[run]]) & (piece[hit[run] - 1] == piece[hit[run]])
            length = np.diff(np.append(run, len(hit)))
            hit = hit[((np.arange(len(hit)) - np.repeat(run, length)) % 2 == 0) & ~np.repeat(inside, length)]
            symbols[hit] = self._made[rank[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            now = np.cumsum(keep)[hit] - 1
            symbols, piece, rank = symbols[keep], piece[keep], rank[keep]
            for at in (now, now[now > 0] - 1):  # only pairs with a new symbol change
                rank[at] = NO_MERGE
                at = at[at + 1 < len(piece)]
                at = at[piece[at] == piece[at + 1]]
                rank[at] = self._merge_of(symbols[at], symbols[at + 1])
        ids, pieces = (np.concatenate(x) for x in zip(*done)) if done else (symbols, piece)
        order = np.argsort(pieces, kind="stable")
        return ids[order], pieces[order]

    def _pieces(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The pieces that the split pattern makes of words, in the vocabulary's
        printable characters, and the number of each one's word."""
        plain = [k for k, w in enumerate(words) if _PLAIN(w)]
        pieces = _ASCII_PIECES(" ".join([words[k] for k in plain]).lower())
        gaps = np.fromiter((p == " " for p in pieces), bool, len(pieces))
        owner = np.array(plain, np.int64)[np.cumsum(gaps)[~gaps]] if plain else np.zeros(0, np.int64)
        pieces = [p for p in pieces if p != " "]
        others = []
        for k in sorted(set(range(len(words))).difference(plain)):
            clean = self._library.normalizer.normalize_str(words[k])
            found = [p for p, _ in self._library.pre_tokenizer.pre_tokenize_str(clean) if p]
            pieces += found
            others += [k] * len(found)
        return pieces, np.append(owner, np.array(others, np.int64))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word (no white space, no special token inside)."""
        pieces, owner = self._pieces(words)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        last = np.zeros(len(points), np.int64)
        last[np.cumsum(sizes) - 1] = 1
        ids, piece = self.merge(self._symbol[last, points], np.repeat(np.arange(len(pieces)), sizes))
        word = owner[piece]
        order = np.argsort(word, kind="stable")
        data, ends = ids[order].astype("<u4").tobytes(), 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of whole texts (NULL: empty), in slices of about
        ``SLICE_CHARS`` characters whose new words are merged together."""
        held, size = [], 0
        for text in texts:
            parts = self._special.split(text or "") if "<" in (text or "") else [text or ""]
            words = self._words(parts[0])
            for mark, part in zip(parts[1::2], parts[2::2]):
                words += [mark, *self._words(part)]
            held.append(words)
            size += len(text or "")
            if size >= SLICE_CHARS:
                yield from self._look_up(held)
                held, size = [], 0
        yield from self._look_up(held)

    def _look_up(self, documents: list[list[str]]) -> Iterable[bytes]:
        if len(self._ids) > CACHE_WORDS:
            self._ids = dict(self._fixed)
        new = list(set().union(*documents).difference(self._ids))
        if new:
            self._ids.update(zip(new, self.encode_words(new)))
        return [b"".join(map(self._ids.__getitem__, words)) for words in documents]

    def decode(self, ids: bytes) -> str:
        """The stored tokens of the ids, special ones and end marks included,
        with a space between two."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[str, MergeEncoder] = {}


def merge_encoder(path: str) -> MergeEncoder:
    """The encoder of a vocabulary file, kept for later tasks of the process."""
    if path not in _encoders:
        _encoders[path] = MergeEncoder(path)
    return _encoders[path]


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every row of ``docs`` (doc_id,
    text), in one pass without a shuffle.

    NULL and empty texts have no ids.  Repeated rows, and rows without doc_id, are
    encoded like all others; other columns are not read."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_encoder(path)
        for batch in batches:
            ids = pa.array(encoder.encode(batch.column("text").to_pylist()), pa.binary())
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(x.as_py()) // 4 for x in ids], pa.int64()), ids],
                                  names=["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the decoded ``text`` of every row of ``encoded`` (doc_id,
    ids); NULL and empty ids give an empty text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_encoder(path)
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(
                [encoder.decode(x or b"") for x in batch.column("ids").to_pylist()], pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(rows, "doc_id long, text string")
