"""Byte-pair merges, keyword search and the filter audit against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from domainlens.llm import filter_audit, lexical_search, merge_rounds, queries

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up characters, white space, special tokens and word parts to draw texts from.
PARTS = [*"abcdeéÉÄßİΣς  \t\n\x1c\x00\x7f'stvmlrd0123½²你好안😀#$_-.,!<|>", "\x85", "　", "é", "<|endoftext|>", "'ll",
         "'RE", "the", "aaaa"]


def odd_texts(n: int, seed: int = 0) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", " \n", "a" * 5001, *("".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(n)),
            *("".join(rng.choices("theinan", k=3000)) for _ in range(10))]


def test_merge_rounds_equal_the_library(spark):
    plain, texts = Tokenizer.from_file(WORDS), odd_texts(3000)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = merge_rounds.encode_documents(docs, WORDS)
    ids = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()}
    want = {k: plain.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    assert ids == want
    decoded = {r["doc_id"]: r["text"] for r in merge_rounds.decode_documents(encoded, WORDS).collect()}
    assert decoded == {k: plain.decode(v, skip_special_tokens=False) for k, v in want.items()}


def test_round_trip_digests(spark, scratch):
    texts, plain = odd_texts(40, 3), Tokenizer.from_file(WORDS)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in queries.document_round_trips(spark, scratch).collect():
        ids = plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                hashlib.sha256(plain.decode(ids, skip_special_tokens=False).encode()).hexdigest())


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """Every document scored for every item."""
    terms = lambda text: re.findall("[^\\x00-/:-@\\[-`{-\\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(d, Counter(terms(t))) for d, t in docs]
    held = [(d, c, sum(c.values())) for d, c in found if c]
    df, total, out = Counter(t for _, c, _ in held for t in c), sum(n for *_, n in held), []
    for item, text in items:
        scores = []
        for d, c, n in held:
            m = 10 + 90 * n * len(held) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in set(terms(text)) if c[t]), d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("grid_docs, ranges, terms", [(1 << 14, 512, 200_000), (64, 4, 30)])
def test_search_equals_scoring_every_document(spark, monkeypatch, grid_docs, ranges, terms):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("Sun", "tide", "Ö", "x9") for b in ("", "s", "-ly", "é", "ing", "!!")] + ["the"] * 12
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(k, text(rng.randrange(1, 60))) for k in range(700)]
    docs += [(700, None), (701, ""), (702, "?!"), (703, text(20_000)), *((800 + k, docs[5][1]) for k in range(30))]
    items = [(k, text(rng.randrange(1, 12))) for k in range(20)] + [(20, None), (21, "..."), (22, "unheard"), (23, docs[5][1])]
    for name, value in (("GRID_DOCS", grid_docs), ("RANGES", ranges), ("BLOCK_TERMS", terms)):
        monkeypatch.setattr(lexical_search, name, value)
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    got = lexical_search.search_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 10)


def test_search_takes_empty_tables(spark):
    none, some = (spark.createDataFrame(rows, "item_id long, doc_id long, text string") for rows in ([], [(1, 1, "word")]))
    for docs, items in ((none, some), (some, none), (none, none)):
        assert lexical_search.search_documents(docs, items).count() == 0


def audited(docs: list[tuple], labels: dict) -> set[tuple]:
    """The filters applied one after another, for every source and order."""
    fails, first = [], {}
    for d, text, _ in sorted(docs):
        first.setdefault(text or "", d)
    for d, text, part in docs:
        t, w = text or "", re.findall("[^ \t-\r]+", text or "")
        fails.append((part or "", d, {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                                      "D": bool(re.search("[#$%&*|]", t)), "E": first[t] < d}))
    out = set()
    for part in {f[0] for f in fails}:
        own, at_any_step = [f for f in fails if f[0] == part], Counter()
        rows = []
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                lost = [f for f in left if f[2][name]]
                left = [f for f in left if not f[2][name]]
                at_any_step[name] += len(lost)
                rows.append(("".join(order), step, len(left), len(lost), sum(f[2][name] for f in own) - len(lost),
                             sum(f[2][name] and sum(f[2].values()) == 1 for f in own),
                             sum(labels.get(f[1], (0, 0))[0] == 1 for f in lost), sum(labels.get(f[1], (0, 0))[1] == 1 for f in lost), name))
        out |= {(part, *r[:-1], at_any_step[r[-1]]) for r in rows}
    return out


def test_audit_equals_applying_the_filters(spark):
    rng = random.Random(2)
    vocabulary = [*(f"word{k}" for k in range(90)), "LOUD", "a|b"]
    texts = [None, "", "\x0b", *(" ".join(rng.choices(vocabulary[:rng.choice([20, 90, 91, 92])], k=rng.randrange(1, 120))) for _ in range(150))]
    docs = [(k, rng.choice(texts), rng.choice(["web", "book", None])) for k in range(400)]
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 400, 3)}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, good int").repartition(3)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = list(map(tuple, filter_audit.audit_filters(table, marks).collect()))
    assert len(got) == 3 * 600 and set(got) == audited(docs, labels)
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0
