"""Main text of web pages, by a recurrent block labeller.

A page is cut into its leaf blocks: runs of text between block-level tags.  Every
block becomes two vectors, one for its tag path (names, classes, ids and roles of
the elements around it, its size and its share of links) and one for its hashed
words.  A bidirectional LSTM reads all blocks of a page in order and says for each
whether it belongs to the article, so a block is judged by the whole page.

The network is trained in numpy on a bounded sample of the pages themselves.
Elements whose meaning is plain (``article``, ``nav``, ``footer``, ...) label their
blocks; because one site uses only a few of them, each pass over the sample puts the
same blocks into other containers that pages use for such parts, or into containers
whose names say nothing, so that the parts around a named article need no known name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlens.llm.textbatch import text_slices

BUCKETS = 4096
WIDTH = 8  # of the path vector and of the word vector
STATE = 12
CELLS = 1 << 15  # blocks that one run of the network holds, padding included

# Elements whose text flows on in the block around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base col embed hr input link meta param source track".split())
# A new one of these closes an open one of the same kind.
CLOSES_ITSELF = set("p li dt dd tr td th option".split())

# Names of elements, classes, ids and roles that mark the article and other parts.
MAIN = "article main content post entry story body-text".split()
OTHER = ("nav menu header footer aside sidebar form ad ads advert advertisement banner cookie consent notice "
         "comment comments reply share social related promo popup modal newsletter subscribe login breadcrumb "
         "pagination button select dialog widget sponsor disclaimer navigation complementary contentinfo "
       "copyright disqus discussion responses").split()
_MAIN, _OTHER = set(MAIN), set(OTHER)
# Lines that stand below an article, often in a container without a telling name.
SMALL_PRINT = ("© {} {}. All rights reserved.", "Copyright {} {}", "Copyright © {} {}", "© {} {}", "(c) {} {}. All rights reserved",
               "© {} {}. Alle Rechte vorbehalten.", "© {} {}. Tous droits réservés.", "© {} {}. Todos los derechos reservados.")
# Elements that hold text in every part of a page, so they say nothing about the part.
TEXT_PATHS = [x.split() for x in ("p", "div", "h1", "h2", "h3", "ul li", "ol li", "table tr td", "table tr th", "dl dd", "pre",
                                  "blockquote", "blockquote p", "figure figcaption", "section p", "div p")]

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:script|style|title|template|noscript|iframe|svg|textarea)\b[^>]*+>.*?"
    r"(?:</(?:script|style|title|template|noscript|iframe|svg|textarea)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*+>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.I)
_WORD = re.compile(r"[^\W_]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]


def page_blocks(html: str) -> list[Block]:
    """The non-empty leaf blocks of a page, in order, with character references
    decoded and white space turned into single spaces.  A header inside an article
    introduces it, so the name ``header`` is left out of paths there."""
    blocks, stack, parts, linked, in_link, at = [], [], [], 0, False, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            share = min(3, int(4 * linked / max(1, sum(map(len, parts)))))
            path = [n for _, names in stack for n in names]
            blocks.append(Block(text, (*path, f"links {share}", f"size {len(text).bit_length() // 2}")))
        parts.clear()
        linked = 0

    def pop(name: str) -> None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] == name:
                del stack[k:]
                return

    for tag in _MARKUP.finditer(html):
        text = html[at:tag.start()]
        at = tag.end()
        if text:
            parts.append(text)
            linked += in_link * len(text)
        name = (tag["name"] or "").lower()
        if name == "a":
            in_link = not tag["end"]
        if not name or name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        if tag["end"]:
            pop(name)
        elif name not in VOID:
            if name in CLOSES_ITSELF:
                pop(name)
            marks = " ".join(filter(None, (x for m in _NAMES.findall(tag["rest"]) for x in m))) if tag["rest"] else ""
            names = (name, *_WORD.findall(marks.lower()))
            if "header" in names and any(opened in ("article", "main") for opened, _ in stack):
                names = tuple(n for n in names if n != "header")
            stack.append((name, names))
    parts.append(html[at:])
    close()
    return blocks


def _plain_label(path: tuple[str, ...]) -> int:
    """1 in the article, 0 outside, by the innermost element that says so."""
    for name in reversed(path):
        if name in _MAIN or name in _OTHER:
            return int(name in _MAIN)
    return -1


def _bucket(name: str) -> int:
    h = 2166136261
    for b in name.encode():
        h = (h ^ b) * 16777619 & 0xFFFFFFFF
    return h % BUCKETS


class _Buckets(dict):
    def __missing__(self, name: str) -> int:
        if len(self) > 100_000:
            self.clear()
        found = self[name] = _bucket(name)
        return found


_buckets = _Buckets()


def _bags(paths: list[tuple[str, ...]], texts: list[str]) -> tuple[tuple, tuple]:
    """Hashed names and hashed words of blocks, each as (block, bucket)."""
    sizes = [len(p) for p in paths]
    names = np.repeat(np.arange(len(paths)), sizes), np.array([_buckets[n] for p in paths for n in p], np.int64)
    rows, words = [], []
    for t in text_slices(pa.array(texts, pa.string()), lower=True):
        rows.append(t.doc + t.first)
        words.append((t.words % np.uint64(BUCKETS)).astype(np.int64))
    return names, (np.concatenate(rows), np.concatenate(words))


def _mean_rows(table: np.ndarray, bag: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """The mean of each block's rows; every block has at least one."""
    rows, ids = bag
    first = np.searchsorted(rows, np.arange(n))
    return np.add.reduceat(table[ids], first) / np.diff(np.append(first, len(rows)))[:, None].astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(x: np.ndarray, real: np.ndarray, w: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of an LSTM over x [time, page, feature]; states are zero where
    ``real`` [time, page] is."""
    h = c = np.zeros((x.shape[1], STATE), np.float32)
    out = np.empty((*x.shape[:2], STATE), np.float32)
    ones = np.ones((x.shape[1], 1), np.float32)
    for t in range(len(x)):
        joined = np.concatenate([x[t], h, ones], 1)
        z = joined @ w
        gates, new = _sigmoid(z[:, :3 * STATE]), np.tanh(z[:, 3 * STATE:])
        take, hold, show = np.split(gates, 3, 1)
        before, m = c, real[t][:, None]
        c = (hold * c + take * new) * m
        shown = np.tanh(c)
        h = out[t] = show * shown
        if keep is not None:
            keep.append((joined, take, hold, show, new, before, shown, m))
    return out


def _read_back(slope: np.ndarray, w: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and the weights, from the states' slopes."""
    d_w, d_x = np.zeros_like(w), np.empty((*slope.shape[:2], 2 * WIDTH), np.float32)
    d_h = d_c = np.zeros(slope.shape[1:], np.float32)
    for t in range(len(slope) - 1, -1, -1):
        joined, take, hold, show, new, before, shown, m = kept[t]
        d_h = d_h + slope[t]
        d_c = (d_c + d_h * show * (1 - shown ** 2)) * m
        d_z = np.concatenate([d_c * new * take * (1 - take), d_c * before * hold * (1 - hold),
                              d_h * shown * show * (1 - show), d_c * take * (1 - new ** 2)], 1)
        d_w += joined.T @ d_z
        d_joined = d_z @ w.T
        d_x[t], d_h, d_c = d_joined[:, :2 * WIDTH], d_joined[:, 2 * WIDTH:-1], d_c * hold
    return d_x, d_w


def _article_probability(w: dict[str, np.ndarray], x, real, ahead=None, behind=None):
    h0 = _read(x, real, w["ahead"], ahead)
    h1 = _read(x[::-1], real[::-1], w["behind"], behind)[::-1]
    both = np.concatenate([h0, h1], 2)
    return _sigmoid(both @ w["out"] + w["bias"]), both


def _elsewhere(page: list[tuple[Block, int]], spare: list[str], rng) -> list[tuple[tuple[str, ...], str, int]]:
    """The blocks of a page in other containers: one to three names for the
    article (or, at times, none), others for the parts around it, and a few
    passages of other pages as such parts or as more of the article.  Around a named
    article some parts have a name that no other page uses.  Many blocks get another
    text element, and some only a few of their words, so that neither a list nor a
    short line gives a part away.  Half of the pages end in a line of small print."""
    main = list(rng.choice(MAIN, rng.integers(1, 4))) if rng.random() < 0.8 else []
    wrap = ["html", "body", "div", "section"][rng.integers(0, 2):rng.integers(2, 5)]
    inside = lambda: TEXT_PATHS[rng.integers(0, len(TEXT_PATHS))]

    def passage() -> str:
        text = spare[rng.integers(0, len(spare))]
        return " ".join(text.split()[:rng.integers(1, 12)]) if rng.random() < 0.4 else text

    def outside() -> list[str]:
        return [f"part{rng.integers(0, 1 << 30)}"][:rng.integers(0, 2)] if main and rng.random() < 0.3 else [rng.choice(OTHER)]

    def placed(parts: list[str], text: str, links: str, label: int):
        return (*wrap, *parts, *inside(), links, f"size {len(text).bit_length() // 2}"), text, label

    out = []
    for block, label in page:
        inner = main if label else outside()
        if rng.random() < 0.5:
            out.append(placed(inner, passage() if label and rng.random() < 0.3 else block.text, block.path[-2], label))
        else:
            path = [n for n in block.path if n not in _MAIN and n not in _OTHER]
            out.append(((*wrap, *inner, *path), block.text, label))
    for _ in range(rng.integers(1, 7)):
        at = rng.integers(0, len(out) + 1)
        around = main if rng.random() < 0.5 else []
        part, links = [*around, rng.choice(OTHER)] if around else outside(), f"links {rng.choice([0, 0, 3])}"
        for _ in range(rng.integers(1, 4)):
            out.insert(at, placed(part, passage(), links, 0))
    if rng.random() < 0.5:
        line = rng.choice(SMALL_PRINT).format(rng.integers(1995, 2035), " ".join(passage().split()[:3]))
        out.append(placed(main if rng.random() < 0.2 else [], line, f"links {rng.choice([0, 0, 1])}", 0))
    return out


def fit_page_net(pages: DataFrame, max_pages: int = 240, steps: int = 700, seed: int = 9, max_html: int = 200_000,
                 max_blocks: int = 50, max_chars: int = 200) -> dict[str, np.ndarray]:
    """Learn from at most about ``max_pages`` pages, chosen by a hash of
    page_id, of up to ``max_html`` characters each.  The lesson of a page is a run of
    ``max_blocks`` of its blocks from a random place, and of each block the words in
    its first ``max_chars`` characters; extraction reads pages of any size whole.
    Without a page that names its article the network knows only made-up containers
    around the pages' own text."""
    some = pages.where(F.length("html").between(1, max_html))
    share = max_pages / max(1, some.count())
    picked = some.where(F.abs(F.xxhash64("page_id", F.lit(seed))) < int(min(share, 0.999999) * 2 ** 63)) if share < 1 else some
    blocks = [page_blocks(r["html"]) for r in picked.select("html").orderBy("page_id").toLocalIterator()]
    rng = np.random.default_rng(seed)
    starts = [rng.integers(0, max(1, len(page) - max_blocks + 1)) for page in blocks]
    sample = [p for p in ([(b, _plain_label(b.path)) for b in page[k:k + max_blocks]] for k, page in zip(starts, blocks))
              if p and all(label >= 0 for _, label in p)]
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    w = {"names": draw(BUCKETS, WIDTH), "words": draw(BUCKETS, WIDTH) * 0.1, "out": draw(2 * STATE),
         "ahead": draw(2 * WIDTH + STATE + 1, 4 * STATE), "behind": draw(2 * WIDTH + STATE + 1, 4 * STATE),
         "bias": np.zeros(1, np.float32)}
    spare = [b.text for page in sample for b, _ in page] or ["text"]
    sample = sample or [[(Block("text", ("p", "links 0", "size 1")), 1)]]
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        batch = [[(b.path, b.text, y) for b, y in sample[k]] if rng.random() < 0.3 else _elsewhere(sample[k], spare, rng)
                 for k in rng.integers(0, len(sample), 16)]
        flat = [block for page in batch for block in page]
        names, words = _bags([b[0] for b in flat], [b[1][:max_chars] for b in flat])
        page = np.repeat(np.arange(len(batch)), [len(p) for p in batch])
        place = np.concatenate([np.arange(len(p)) for p in batch])
        vectors = np.concatenate([_mean_rows(w["names"], names, len(flat)), _mean_rows(w["words"], words, len(flat))], 1)
        x = np.zeros((place.max() + 1, len(batch), 2 * WIDTH), np.float32)
        real, want = np.zeros(x.shape[:2], np.float32), np.zeros(x.shape[:2], np.float32)
        x[place, page], real[place, page], want[place, page] = vectors, 1, [b[2] for b in flat]
        ahead, behind = [], []
        found, both = _article_probability(w, x, real, ahead, behind)
        wrong = (found - want) * real / len(flat)
        slope = wrong[:, :, None] * w["out"]
        d_x0, d_ahead = _read_back(slope[:, :, :STATE], w["ahead"], ahead)
        d_x1, d_behind = _read_back(slope[::-1, :, STATE:], w["behind"], behind)
        d_vectors = (d_x0 + d_x1[::-1])[place, page]
        g = {"out": np.einsum("tp,tps->s", wrong, both), "bias": wrong.sum(keepdims=True)[0],
             "ahead": d_ahead, "behind": d_behind}
        for key, (rows, ids), part in (("names", names, d_vectors[:, :WIDTH]), ("words", words, d_vectors[:, WIDTH:])):
            g[key] = np.zeros_like(w[key])
            np.add.at(g[key], ids, part[rows] / np.bincount(rows)[rows, None])
        for k, v in g.items():
            mean[k] = 0.9 * mean[k] + 0.1 * v
            spread[k] = 0.99 * spread[k] + 0.01 * v * v
            pace = 0.03 * (1 - step / (steps + 1))
            w[k] = (w[k] - pace * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-7)
                    ).astype(np.float32)
    return w


def label_blocks(w: dict[str, np.ndarray], pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the article."""
    out = [np.zeros(0, bool)] * len(pages)
    order = sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k]))
    while order:
        longest = len(pages[order[-1]])
        some = [order.pop() for _ in range(min(len(order), max(1, CELLS // longest)))]
        flat = [b for k in some for b in pages[k]]
        names, words = _bags([b.path for b in flat], [b.text for b in flat])
        sizes = [len(pages[k]) for k in some]
        page, place = np.repeat(np.arange(len(some)), sizes), np.concatenate([np.arange(n) for n in sizes])
        x, real = np.zeros((longest, len(some), 2 * WIDTH), np.float32), np.zeros((longest, len(some)), np.float32)
        x[place, page] = np.concatenate([_mean_rows(w["names"], names, len(flat)), _mean_rows(w["words"], words, len(flat))], 1)
        real[place, page] = 1
        found = _article_probability(w, x, real)[0]
        for column, k in enumerate(some):
            out[k] = found[:len(pages[k]), column] > 0.5
    return out


def extract_text(pages: DataFrame, w: dict[str, np.ndarray]) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: the article's blocks,
    one a line.  A NULL or empty page has an empty text; repeated rows repeat."""
    shared = pages.sparkSession.sparkContext.broadcast(w)  # a fixed number of weights

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                blocks = [page_blocks(x.as_py() or "") for x in part.column("html")]
                texts = ["\n".join(b.text for b, keep in zip(page, kept) if keep)
                         for page, kept in zip(blocks, label_blocks(shared.value, blocks))]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                      names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(rows, f"page_id {kind}, url string, text string")
