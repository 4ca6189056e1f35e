"""The corpus operators on small made-up texts: odd rows, empty tables, and the
results that brute force, a round trip or the text itself states."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from domainlens.llm import (imatch, language_net, licences, mixing, ngram_join, packing, page_text, quality_model,
                            quality_rules, token_files)

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, n int"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(["river", "stone", "walks", "under", "bright", "seven", "letters", "garden", "slowly", "the"])
            + rng.choice(["", "s", "ly", "ing"]) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 200)
    near = [*base[:60], "changed", *base[61:]]
    return [None, "", " \n ", "Hi.", "Hi.", " ".join(base), " ".join(near), " ".join(base).upper(), "3 4 5",
            "\u4f60\u597d \U0001F600 caf\u00e9 <|endoftext|> x<|endoftext|>y", "Intro.\nReleased under the MIT License.\nEnd.", "### $$$ " * 40,
            " ".join(prose(2, 30_000)), *[" ".join(prose(k, 60)) for k in range(3, 20)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use for their results."""
    rows = [(i, t, None if i % 7 == 0 else "en", "big" if i % 3 else None, len(t or ""), 0.5, "x", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_similar_documents_equal_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = (t or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.join_similar(docs).collect()}
    assert got == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_large_neighbourhoods_in_tiles_find_the_same_links(spark, monkeypatch):
    """Short notices that differ in their last word or in their first."""
    words = prose(30, 24)
    notices = [" ".join([*words, f"end{k}"]) for k in range(40)] + [" ".join([f"start{k}", *words]) for k in range(20)]
    table = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    whole = sorted(ngram_join.join_similar(table).collect())
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 9)
    assert sorted(ngram_join.join_similar(table).collect()) == whole
    assert {(r["component_id"], r["n_links"]) for r in whole} == {(0, 59)}


def test_overlaps_of_rare_and_common_grams():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 60, 40)) for _ in range(30)]
    got = ngram_join.overlap_counts(np.append(0, np.cumsum([len(s) for s in sets])), np.concatenate(sets))
    np.fill_diagonal(got, 0)
    assert got.tolist() == [[0 if a is b else len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_token_files_round_trip(spark, docs, texts, scratch):
    token_files.write_tokens(docs, BYTES, f"{scratch}/tokens")
    rows = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    at, plain = 0, Tokenizer.from_file(BYTES)
    for row, text in zip(rows, texts, strict=True):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (at, want)
        at += len(want)


def test_block_parts_decode_alone_and_damage_shows():
    ids = np.random.default_rng(1).zipf(1.5, 400_000) % 5000
    found, counts = np.unique(ids, return_counts=True)
    table = token_files.FrequencyTable(found, token_files.shares_of(counts))
    block = token_files.encode_block(ids, table) | {"n_tokens": len(ids), "part": 0, "block": 0}
    step = token_files.CHECKPOINT_STEPS * token_files.LANES
    assert (token_files.decode_part(block, table, 2) == ids[2 * step:3 * step]).all()
    block["words"] = block["words"][:-4] + b"abcd"
    with pytest.raises(ValueError):
        token_files.decode_block(block, table)


def test_packing_places_every_id_once(docs, texts):
    rows, plain = packing.pack_documents(docs, WORDS).toPandas(), Tokenizer.from_file(WORDS)
    windows = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (windows["length"].sum() == windows["window"].first()).all()
    assert windows["window"].first().map(lambda n: n & (n - 1) == 0 and n <= 4096).all()
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.array([*plain.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert pieces["length"].sum() * 4 == len(ids)
        assert all(zlib.crc32(ids[4 * p.start:4 * (p.start + p.length)]) == p.ids_crc32 for p in pieces.itertuples())


def test_each_tier_fills_windows_of_its_size():
    lengths = [9000, 3000, 1500, 1500, 1500, 700, 700, 600, 300, 300, 300, 200, 100]
    windows, rest = packing.fill_windows([packing.Piece(k, 0, bytes(4 * n), n) for k, n in enumerate(lengths)])
    sizes = [sum(len(p.ids) for p in w) // 4 for w in windows]
    assert sizes == [min(s for s in packing.SIZES if 4 * s >= len(w[0].ids)) for w in windows]
    assert {4096, 2048} <= set(sizes) and sum(sizes) + sum(len(p.ids) for p in rest) // 4 == sum(lengths)
    assert sum(map(len, packing.by_size(windows))) == len(windows)


def test_mixing_follows_the_rates(spark):
    many = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 30_000, "a").alias("source"),
                                      F.lit("x").alias("copy"), F.lit(1).alias("row"))
    mixed = mixing.mix_sources(many, {"a": 1, None: 3})
    assert mixed.columns == many.columns
    got = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(got["a"] - 10_000) < 500 and abs(got[None] - 30_000) < 900


def test_rules_and_quality(spark, docs):
    labels = spark.createDataFrame([(11, 0), (5, 1), (5, 1), (6, None)], "doc_id long, label int")
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(docs, labels).collect()}
    assert got[0]["n_words"] == 0 and got[0]["base_failed"] and got[5]["kept"]
    assert got[11]["n_symbols"] == 240 and got[11]["n_repeat_words"] == 80 and not got[11]["kept"]
    model = quality_model.fit_quality_model(docs.select("doc_id", "text", "n_chars").join(labels, "doc_id"), ("n_chars",))
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, model).collect()}
    assert len(scores) == docs.count() and 0 <= min(scores.values()) and scores[5] > scores[11]


def test_language(spark, docs):
    other = spark.createDataFrame([(100 + k, " ".join(w[::-1] + "o" for w in prose(k, 80)), "xx") for k in range(30)],
                                  "doc_id long, text string, lang string")
    both = docs.select("doc_id", "text", "lang").union(other)
    got = {r["doc_id"]: r for r in language_net.identify_language(both, language_net.fit_language_net(both, steps=80)).collect()}
    assert [got[k]["lang_pred"] for k in (0, 1, 2, 8, 12, 101, 110)] == ["und"] * 4 + ["en", "xx", "xx"]


def test_equal_texts_have_equal_fingerprints(docs):
    got = {r["doc_id"]: r["fingerprint"] for r in imatch.fingerprint_documents(docs, imatch.band_lexicon(docs)).collect()}
    assert got[3] == got[4] and got[0] == got[1] and got[12] != got[13]


def test_licence_notice(docs):
    assert [tuple(r) for r in licences.find_licences(docs).collect()] == [(10, "Released under the MIT License.", "MIT", 1.0)]


def test_licence_notices_among_other_words(spark):
    """Made-up lines around published notices."""
    grant = next(t for _, t in licences.TEMPLATES if t.startswith("Permission is hereby granted")).split()
    wrapped = "\n".join(" ".join(grant[k:k + 12]) for k in range(0, len(grant), 12))
    rows = [(0, "Copyright (c) 2024 Example Ltd. Released under the MIT License. (Thanks!)"), (1, f"Some tool\n{wrapped}\nEnjoy"),
            (2, "Code: released under\nthe MIT License. Texts: Licensed under CC BY-NC 4.0, pictures too.")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [
        (0, "Released under the MIT License.", "MIT", 1.0), (1, wrapped, "MIT", 1.0),
        (2, "Licensed under CC BY-NC 4.0,", "CC-BY-NC-4.0", 1.0), (2, "released under\nthe MIT License.", "MIT", 1.0)]


def test_every_licence_of_a_notice(spark):
    """Each published text is read whole and stands for all licences that have it, and for no other."""
    known = {}
    for name, text in licences.TEMPLATES:
        known.setdefault(text, set()).add(name)
    assert known[licences.REDISTRIBUTION] > {"BSD-2-Clause", "BSD-3-Clause"}
    texts = [*known, "This work is licensed under the GNU Lesser General Public License, version 2.1.", "Released under the BSD 2-Clause License.",
             "This work is licensed under the GNU General Public License."]
    want = [*known.values(), {"LGPL-2.1"}, {"BSD-2-Clause"}, {"GPL-1.0", "GPL-2.0", "GPL-3.0"}]
    got = [set() for _ in texts]
    for r in licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        assert r["notice"] == texts[r["doc_id"]]
        got[r["doc_id"]].add(r["licence"])
    assert [(t, g) for t, g in zip(texts, got)] == list(zip(texts, want))


def test_nearest_licence_notice_equals_brute_force(spark):
    rng = random.Random(5)
    templates = [("one", "a b c d e f g"), ("two", "c a b a d b e c f")]
    rows = [(k, " ".join(rng.choices("abcdefgx", k=8)) + " " + " ".join(
        w for w in rng.choice(templates)[1].split() for w in ([w] if rng.random() < 0.9 else [w, "x"])) + " a" * (k % 3)) for k in range(150)]
    want = {}
    for k, text in rows:
        pairs = list(zip(text.split(), text.split()[1:]))
        for _, t in templates:
            known = set(zip(t.split(), t.split()[1:]))
            for i in range(len(pairs)):
                for j in range(i + 1, len(pairs) + 1):
                    own = len(known & set(pairs[i:j]))
                    dice = 2 * own / (own + sum(p not in known for p in pairs[i:j]) + len(known))
                    if dice >= 0.8:
                        want[k] = max(want.get(k, 0), dice)
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), templates)
    assert {r["doc_id"]: r["d"] for r in got.groupBy("doc_id").agg(F.max("dice").alias("d")).collect()} == want
    assert len(set(want.values())) > 3


def test_page_text(spark):
    part = "<p>Some <b>long</b> paragraph &amp; more text, number {}.<br>Next</p>"
    page = "<nav><a href='/'>Home</a></nav><article><h1>T</h1>{}</article><footer>Imprint</footer>"
    rows = [(k, "u", page.format(part.format(k) * 3)) for k in range(20)] + [(20, "u", None), (21, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(pages, page_text.fit_page_net(pages, steps=150)).collect()}
    assert got[20] == got[21] == ""
    assert got[3] == "\n".join(["T"] + ["Some long paragraph & more text, number 3. Next"] * 3)


# Pages made up for this test.  Text marked with a star belongs to the article.
LAYOUTS = {
    "sidebar": "<div class=header><a href=/>Home</a></div><div class=content><p>*A</p><p>*B</p></div>"
               "<div class=sidebar><h3>Latest posts</h3><ul><li><a href=a>Ten tips for your garden</a></li></ul></div>",
    "comments inside": "<main><article><p>*A</p><p>*B</p><section class=comments><h2>2 comments</h2>"
                       "<div class=comment><p>Great news, I cross that bridge every day!</p></div></section></article></main>",
    "notice and form": "<div class=cookie-notice><p>We use cookies to improve this site.</p></div><main><p>*A</p><p>*B</p></main>"
                       "<form><label>Email</label><button>Sign up</button></form>",
    "lists": "<nav><ul><li><a href=/>Home</a></li></ul></nav><article><p>*A</p><ul><li>*First item of the plan</li>"
             "<li>*Second item</li></ul><blockquote>*We are glad.</blockquote><p>*B</p></article>",
    "header of the article": "<header class=site-header><p>Town news</p></header><article class=post><header class=entry-header>"
                             "<h1>*New bridge for the town</h1></header><p>*A</p><p>*B</p></article><footer>Imprint</footer>",
    "comment service": "<nav><a href=/>Home</a></nav><article><h1>*New bridge</h1><p>*A</p><p>*B</p></article>"
                       "<div id=disqus_thread><p>I cross that bridge every day, great news!</p></div>",
    "small print": "<div class=content><h1>*New bridge</h1><p>*A</p><p>*B</p></div><div>© 2024 Example Media. All rights reserved.</div>",
}


def test_page_text_of_other_layouts(spark, sf001):
    net = page_text.fit_page_net(spark.read.parquet(f"{sf001}/pages.parquet"))
    long = {"*A": "*The council voted on Tuesday to widen the bridge over the river.",
            "*B": "*Work begins in spring and should take about nine months, the mayor said."}
    for name, body in LAYOUTS.items():
        for short, text in long.items():
            body = body.replace(short, text)
        blocks = page_text.page_blocks(f"<html><body>{body}</body></html>")
        kept = page_text.label_blocks(net, [[b._replace(text=b.text.lstrip("*")) for b in blocks]])[0]
        assert kept.tolist() == [b.text.startswith("*") for b in blocks], name


def test_stages_keep_columns_and_take_empty_tables(spark, docs, scratch):
    spark.createDataFrame([(5, 1, 0), (11, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, scratch)
            assert table.columns == docs.columns
            table = spark.createDataFrame(table.collect(), docs.schema)
        packed = corpus_pipeline.STAGES[-1][1](spark, table, scratch)
        assert packed.select("doc_id").distinct().count() == table.select("doc_id").distinct().count()
