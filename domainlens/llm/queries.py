"""The jobs of this package over a folder of stored tables: each applies one
operator to its whole table and reports a digest per document or page."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.llm import (filter_audit, imatch, language_net, lexical_search, licences, merge_rounds, mixing, ngram_join,
                            packing, page_text, quality_model, quality_rules, token_files)
from domainlens.llm.ordered import beside_next, successors
from domainlens.llm.textbatch import SLICE_BYTES, text_slices
from domainlens.session import job_dir, read_table

KEEP_SCORE = 0.7


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def _task_count(df: DataFrame) -> int:
    """As many tasks as the scan has, at least the session's shuffle width."""
    return max(df.rdd.getNumPartitions(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, by a recurrent network over its bytes."""
    docs = read_table(spark, base, "documents")
    net = language_net.fit_language_net(docs.where(~held_out()).select("doc_id", "text", "lang"))
    found = language_net.identify_language(docs, net)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half
    gives way to the start of the next document, with their likenesses."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    lexicon = spark.sparkContext.broadcast(imatch.band_lexicon(docs))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = lambda texts: imatch.fingerprints(
            next(text_slices(pa.array(texts, pa.string()), lower=True, limit=1 << 40)), lexicon.value)
        for ids, texts in successors(batches, SLICE_BYTES // 4):
            edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:])]
            found, changed = prints(texts), prints(edited)
            own = found.rows(slice(-1))
            yield pa.record_batch({
                "doc_id": pa.array(ids, pa.int64()),
                "n_chars": pa.array([len(x) for x in texts[:-1]], pa.int64()),
                "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                "fingerprint": list(map(imatch.as_text, *own)),
                "edited_fingerprint": list(map(imatch.as_text, *changed)),
                "near_edited": imatch.likeness(own, changed),
                "near_next": imatch.likeness(own, found.rows(slice(1, None)))})

    return beside_next(docs, _task_count(docs)).mapInArrow(
        rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, by a factorisation machine."""
    docs = read_table(spark, base, "documents")
    labels = (read_table(spark, base, "labels").where(~held_out() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label")))
    model = quality_model.fit_quality_model(docs.select("doc_id", "text", "n_chars").join(labels, "doc_id"),
                                            metadata=("n_chars",))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, by base rules and
    an isolation forest over the counts."""
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_rules.judge_documents(read_table(spark, base, "documents"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def document_tokens(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place and checksum in compressed token files, read back
    from the files that this job writes."""
    path = f"{job_dir(spark, 'token-files')}/tokens"
    token_files.write_tokens(read_table(spark, base, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers), path)
    return token_files.read_tokens(spark, path, digest=True)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents, mixed so that small sources weigh more."""
    return mixing.mix_sources(read_table(spark, base, "documents"), copy_column="copy")


def packed_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all documents in training windows of up to 4096 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.find_licences(read_table(spark, base, "documents"))


def _tokenizer(name: str, folder: str | None) -> str:
    """A tokenizer file in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = read_table(spark, base, "pages")
    return page_text.extract_text(pages, page_text.fit_page_net(pages)).withColumn(
        "n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that nearly copy each other, by five-word shingles."""
    return ngram_join.join_similar(read_table(spark, base, "documents"))


def document_round_trips(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document and checksums of its ids and of the text
    that they decode to."""
    path = _tokenizer("word_bpe_49k.json", tokenizers)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_rounds.merge_encoder(path)
        for batch in batches:
            found = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                     for ids in encoder.encode(batch.column("text").to_pylist())]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, zip(*found))],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, base, "documents").select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def item_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best by keywords."""
    return lexical_search.search_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five quality filters remove from each source, in all 120 orders."""
    return filter_audit.audit_filters(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
