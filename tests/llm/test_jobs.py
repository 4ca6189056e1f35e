"""The corpus jobs over small stored tables, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from domainlens.llm import imatch, queries
from domainlens.llm.textbatch import text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "river stone walks under bright seven letters garden slowly the and of winter paper".split()


def _text(seed: int) -> str | None:
    rng = random.Random(seed)
    odd = [None, "", " \n\t", "One", "café \U0001F600 <|endoftext|> 你好", "# a | b\n# a | b\n\n# a | b", "same words " * 200]
    if seed < len(odd):
        return odd[seed]
    return "\n".join(" ".join(rng.choices(WORDS, k=rng.randint(1, 30))) for _ in range(rng.choice([1, 5, 400 if seed % 20 == 0 else 9])))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return {k * 3: _text(k) for k in range(80)}


@pytest.fixture(scope="module")
def base(spark, texts, tmp_path_factory) -> str:
    """Stored documents and labels, made up for these tests."""
    folder = str(tmp_path_factory.mktemp("jobs"))
    docs = [(k, t, "en" if k % 2 else None, "web", len(t or "")) for k, t in texts.items()]
    (spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
     .repartition(3).write.parquet(f"{folder}/documents.parquet"))
    labels = [(k, int(len(t or "") > 200), 0) for k, t in texts.items() if k % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _ids(name: str, texts: dict[int, str | None], end: int = 2) -> dict[int, np.ndarray]:
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {k: np.array([*library.encode(t or "", add_special_tokens=False).ids, end], "<u4") for k, t in texts.items()}


def test_tokens_read_back_equal_the_library(spark, base, texts):
    want, start = {}, 0
    for k, ids in _ids("byte_bpe_50k.json", texts).items():
        want[k] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in queries.document_tokens(spark, base).collect()} == want


def test_packed_pieces_hold_each_id_once(spark, base, texts):
    ids, reached, filled = _ids("word_bpe_49k.json", texts), Counter(), defaultdict(list)
    for r in queries.packed_documents(spark, base).orderBy("doc_id", "start").collect():
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert (r["start"], r["doc_tokens"]) == (reached[r["doc_id"]], len(ids[r["doc_id"]]))
        assert (len(piece), zlib.crc32(piece.tobytes())) == (r["length"], r["ids_crc32"])
        reached[r["doc_id"]] += r["length"]
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    assert reached == {k: len(x) for k, x in ids.items()}
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096


def test_edited_texts_and_their_fingerprints(spark, base, texts):
    order = sorted(texts, reverse=True)
    got = {r["doc_id"]: r for r in queries.document_fingerprints(spark, base).collect()}
    assert got.keys() == texts.keys()
    for k, after in zip(order, order[1:] + order[:1]):
        text, other = texts[k] or "", texts[after] or ""
        edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        assert (got[k]["n_chars"], got[k]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[k]["near_edited"] <= 1 and 0 <= got[k]["near_next"] <= 1
        if edited == text:
            assert got[k]["fingerprint"] == got[k]["edited_fingerprint"] and got[k]["near_edited"] == 1


def test_a_few_changed_terms_change_a_long_text_s_fingerprint():
    terms = [f"term{k}" for k in range(10_000)]
    changed = [" ".join([*terms[:k * 20], *(f"new{k}x{j}" for j in range(20)), *terms[k * 20 + 20:]]) for k in range(50)]
    found = imatch.fingerprints(next(text_slices(pa.array([" ".join(terms), *changed]), lower=True, limit=1 << 40)), np.zeros(0, np.uint64))
    prints = list(map(imatch.as_text, *found))
    assert prints[0] not in prints[1:]
    first = found.rows(np.zeros(50, int))
    assert imatch.likeness(first, found.rows(slice(1, None))).min() > 0.85


def test_rule_counts_equal_plain_python(spark, base, texts):
    for r in queries.document_rules(spark, base).collect():
        text = texts[r["doc_id"]] or ""
        words, seen = WORD.findall(text), set()
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        for k in range(len(words) - 7):
            if windows[tuple(words[k:k + 8])] > 1:
                seen.update(range(k, k + 8))
        repeated = len(seen)
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r["kept"])


@pytest.mark.parametrize("job", [queries.document_quality, queries.document_language])
def test_held_out_rows_are_a_fixed_quarter(spark, base, texts, job):
    got = {r["doc_id"]: r for r in job(spark, base).collect()}
    assert {k: r["held_out"] for k, r in got.items()} == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in texts}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    if job is queries.document_quality:
        assert all(r["predicted"] == (r["score"] >= 0.7) for r in got.values())
