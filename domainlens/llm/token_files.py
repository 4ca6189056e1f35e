"""Token files compressed with an asymmetric numeral system.

``write_tokens`` turns whole texts into token ids and stores them in ascending
order of doc_id under one folder:

``frequencies``  one table for all blocks: every id's share of ``1 << SCALE``,
                 from the counts of the whole corpus;
``blocks``       Parquet rows, one a block of whole documents: their ids and
                 token counts, the coded words, a CRC-32 and checkpoints.

A block is coded on its own with a static range coder (rANS): ``LANES`` symbols,
each with its own 64-bit state, advance together and share one stream of 32-bit
words.  A checkpoint stores the states and the place in the stream, so parts of a
block can be decoded in parallel.  A lost task writes its blocks again from the
stored ids; nothing is kept in a task's memory beyond one block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domainlens.llm.textbatch import store
from domainlens.llm.tokens import encoder

SCALE = 20
LANES = 2048
BLOCK_TOKENS = 1 << 19
CHECKPOINT_STEPS = 64
_LOW = np.uint64(1 << 31)
_U64 = np.uint64


class FrequencyTable:
    """Shares of all ids that occur, as whole parts of ``1 << SCALE``."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        size = int(ids.max()) + 1 if len(ids) else 1
        self.share = np.zeros(size, _U64)
        self.share[ids] = shares
        self.before = np.cumsum(self.share) - self.share
        self.symbol = np.repeat(np.arange(size, dtype=np.uint32), self.share.astype(np.int64))


def shares_of(counts: np.ndarray) -> np.ndarray:
    """Whole parts of ``1 << SCALE`` in proportion to counts, none zero."""
    whole = 1 << SCALE
    if not len(counts):
        return counts
    if len(counts) > whole // 2:
        raise ValueError(f"more than {whole // 2} different token ids")
    parts = np.maximum(1, (counts * ((whole - len(counts)) / counts.sum())).astype(np.int64))
    parts[counts.argmax()] += whole - parts.sum()
    return parts


def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict[str, bytes]:
    """Coded words of one block, its checkpoints (the first is its start) and
    the CRC-32 of its ids."""
    steps = -(-len(ids) // LANES)
    padded = np.full(steps * LANES, table.share.argmax(), np.int64)
    padded[:len(ids)] = ids
    share = table.share[padded].reshape(steps, LANES)
    before = table.before[padded].reshape(steps, LANES)
    state, out, marks, written = np.full(LANES, _LOW, _U64), [], [], 0
    for t in range(steps - 1, -1, -1):
        full = state >= share[t] << _U64(63 - SCALE)
        out.append(state[full].astype("<u4"))
        written += len(out[-1])
        state = np.where(full, state >> _U64(32), state)
        times, rest = np.divmod(state, share[t])
        state = (times << _U64(SCALE)) + rest + before[t]
        if t % CHECKPOINT_STEPS == 0:
            marks.append((written, state))
    words = np.concatenate(out[::-1]) if out else np.zeros(0, "<u4")
    return {"words": words.tobytes(), "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
            "places": np.array([written - w for w, _ in marks[::-1]], "<u8").tobytes(),
            "states": b"".join(s.astype("<u8").tobytes() for _, s in marks[::-1])}


def decode_part(block: dict, table: FrequencyTable, part: int) -> np.ndarray:
    """The ids between one checkpoint and the next."""
    words = np.frombuffer(block["words"], "<u4")
    at = int(np.frombuffer(block["places"], "<u8")[part])
    state = np.frombuffer(block["states"], "<u8").reshape(-1, LANES)[part].copy()
    left = block["n_tokens"] - part * CHECKPOINT_STEPS * LANES
    out = np.empty((min(CHECKPOINT_STEPS, -(-left // LANES)), LANES), np.uint32)
    for t in range(len(out)):
        low = state & _U64((1 << SCALE) - 1)
        out[t] = symbol = table.symbol[low]
        state = table.share[symbol] * (state >> _U64(SCALE)) + low - table.before[symbol]
        need = np.flatnonzero(state < _LOW)
        state[need] = (state[need] << _U64(32)) | words[at:at + len(need)]
        at += len(need)
    return out.ravel()[:left]


def decode_block(block: dict, table: FrequencyTable) -> np.ndarray:
    """All ids of a block; raises ValueError if they fail the checksum."""
    parts = [decode_part(block, table, k) for k in range(len(block["places"]) // 8)]
    ids = np.concatenate([np.zeros(0, np.uint32), *parts])
    if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
        raise ValueError(f"damaged token block {block['part']}/{block['block']}")
    return ids


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, the token count ``n`` and the compressed ``ids`` of every whole
    text (NULL: empty).  The first row of a batch also has ``counts``: the ids that
    occur in the batch, then how often each does, as 64-bit integers."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            sizes, packed, total = [], [], np.zeros(1, np.int64)
            for text in batch.column("text"):
                ids = np.frombuffer(words.encode(text.as_py()), "<u4")
                sizes.append(len(ids))
                # Low and high halves apart: the high half is nearly all zeros.
                packed.append(pa.compress(np.ascontiguousarray(ids.view("<u2").reshape(-1, 2).T), "zstd", asbytes=True))
                found = np.bincount(ids, minlength=len(total))
                found[:len(total)] += total
                total = found
            used = np.flatnonzero(total)
            counts = [np.concatenate([used, total[used]]).astype("<i8").tobytes(), *[None] * (len(sizes) - 1)][:len(sizes)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary()),
                                   pa.array(counts, pa.binary())], names=["doc_id", "n", "ids", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, n long, ids binary, counts binary")


def _unpack(n: int, packed: bytes) -> np.ndarray:
    halves = np.frombuffer(pa.decompress(packed, n * 4, "zstd", asbytes=True), "<u2").reshape(2, n)
    return halves[0] | halves[1].astype(np.uint32) << 16


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.column("counts").to_pylist():
            ids, counts = np.frombuffer(part, "<i8").reshape(2, -1)
            yield pa.record_batch({"id": ids, "count": counts})


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every text of ``docs`` (doc_id, text) with the tokenizer file and
    store the ids under ``path``, a folder that doesn't exist yet.  Repeated
    rows are stored as often as they occur; an empty table gives no blocks.  A row
    without doc_id has no place in the order and is left out."""
    spark = docs.sparkSession
    texts = store(encode_texts(docs, tokenizer), "token-ids")
    counts = (texts.select("counts").where("counts is not null").mapInArrow(_count_ids, "id long, count long")
              .groupBy("id").agg(F.sum("count").alias("count")).orderBy("id").toPandas())  # one row an id
    shares = shares_of(counts["count"].to_numpy())
    (spark.createDataFrame(counts.assign(share=shares), "id long, count long, share long")
     .coalesce(1).write.parquet(f"{path}/frequencies"))
    table = spark.sparkContext.broadcast((counts["id"].to_numpy(), shares))  # at most one row an id

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, part, number = FrequencyTable(*table.value), TaskContext.get().partitionId(), 0
        doc_ids, sizes, ids, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            coded = encode_block(np.concatenate(ids), frequencies)
            return pa.record_batch({
                "part": [part], "block": [number], "n_tokens": [held], "crc32": [coded.pop("crc32")],
                "doc_ids": [np.array(doc_ids, "<i8").tobytes()], "sizes": [np.array(sizes, "<i8").tobytes()],
                **{k: [v] for k, v in coded.items()}})

        for batch in batches:
            for doc_id, n, packed in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "n", "ids"))):
                doc_ids.append(doc_id)
                sizes.append(n)
                ids.append(_unpack(n, packed))
                held += n
                if held >= BLOCK_TOKENS:
                    yield block()
                    number, held = number + 1, 0
                    doc_ids, sizes, ids = [], [], []
        if ids:
            yield block()

    tasks = max(texts.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    (texts.drop("counts").where("doc_id is not null").repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, "part long, block long, n_tokens long, crc32 long, doc_ids binary, sizes binary, "
                         "words binary, places binary, states binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    the ids of every document, as little-endian 32-bit integers; with
    ``digest`` their CRC-32 ``ids_crc32`` in place of the ids."""
    shares = spark.read.parquet(f"{path}/frequencies").orderBy("id").toPandas()
    table = spark.sparkContext.broadcast((shares["id"].to_numpy(), shares["share"].to_numpy()))
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row a writing task
    parts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    starts = (blocks.select("part", "block", "n_tokens").join(parts, "part")
              .select("part", "block", (F.col("part_start") - F.col("n_tokens") + F.sum("n_tokens").over(
                  Window.partitionBy("part").orderBy("block"))).alias("start")))
    last = ("ids_crc32", pa.int64(), "long") if digest else ("ids", pa.binary(), "binary")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = FrequencyTable(*table.value)
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).to_pylist()[0]
                data, size = decode_block(block, frequencies).astype("<u4").tobytes(), np.frombuffer(block["sizes"], "<i8")
                ends = np.cumsum(size)
                found = [data[4 * a:4 * b] for a, b in zip((ends - size).tolist(), ends.tolist())]
                yield pa.record_batch([np.frombuffer(block["doc_ids"], "<i8"), block["start"] + ends - size, size,
                                       pa.array(map(zlib.crc32, found) if digest else found, last[1])],
                                      names=["doc_id", "start", "n_tokens", last[0]])

    return blocks.join(starts, ["part", "block"]).mapInArrow(
        rows, f"doc_id long, start long, n_tokens long, {last[0]} {last[2]}")
