"""From raw documents to packed training windows.

Each stage takes the session, the documents that the stage before it kept and the
folder of the stored tables, and returns a table; ``run`` writes every result to
the shared checkpoint folder and reads it back, so a stage never repeats the work
of an earlier one.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlens.llm import language_net, mixing, ngram_join, packing, quality_model
from domainlens.llm.textbatch import store
from domainlens.session import bounded_broadcast, read_table

MIN_QUALITY = 0.7
MIN_LANGUAGE = 0.3
# Words that a packing task remembers: fewer than by default, as its memory comes on
# top of what the stages before have left in the executors.
PACKING_WORDS = 250_000


def _with_rest(docs: DataFrame) -> DataFrame:
    """The columns that models read, beside all others as one column, so that none
    can clash with a result's name and each text moves once."""
    return docs.select("text", "n_chars", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest"))


def _columns(scored: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents' own columns of scored rows."""
    return scored.select(*["text" if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality model, learned from ``labels``, accepts."""
    labels = (read_table(spark, base, "labels").where("quality is not null")
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label")))
    model = quality_model.fit_quality_model(
        docs.select("doc_id", "text", "n_chars").join(labels, "doc_id"), metadata=("n_chars",))
    scored = quality_model.score_quality(_with_rest(docs), model, keep=("text", "rest"))
    return _columns(scored.where(F.col("score") >= MIN_QUALITY), docs)


def keep_known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a language that the byte network recognises; text without
    letters, or that reads like no single language, goes."""
    net = language_net.fit_language_net(docs.select("doc_id", "text", "lang"))
    found = language_net.identify_language(_with_rest(docs), net, keep=("text", "rest"))
    return _columns(found.where((F.col("lang_pred") != language_net.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE)), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest
    doc_id.  A row that repeats both doc_id and text goes too."""
    groups = store(ngram_join.join_similar(docs), "similar-documents")
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    left = docs.join(bounded_broadcast(copies, 1_000_000), "doc_id", "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        repeated = bounded_broadcast(repeated, 1_000_000)
        left = left.join(repeated, "doc_id", "left_anti").unionByName(
            left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return left.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Copies of documents, so that small sources weigh more."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of documents in training windows.  The tokenizer's folder is the
    one that TOKENIZER_DIR names."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), PACKING_WORDS)


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_language),
    ("near duplicates", keep_one_of_each),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` stored in ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
