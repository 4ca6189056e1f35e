"""Language identification with a bidirectional gated recurrent network that
reads bytes.

Texts are cut into windows of ``WINDOW`` bytes; one gated cell reads each
window forwards, another backwards, and a softmax over both states labels every
position.  A document's probabilities are the mean over its letters.  Thousands
of windows advance together, so a step is a few numpy operations on matrices.
Training is plain backpropagation through time on a bounded sample.

    gate      z_t = clip(E_z[byte] + U_z h_{t-1}, 0, 1)
    candidate c_t = tanh(E_c[byte] + U_c h_{t-1})
    state     h_t = h_{t-1} + z_t * (c_t - h_{t-1})
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from domainlens.llm.textbatch import LOWER, Texts, text_slices

WINDOW = 64
STATE = 8
LANES = 4096
UNKNOWN = "und"


@dataclass
class LanguageNet:
    languages: list[str]
    weights: dict[str, np.ndarray]  # E0, U0 forwards; E1, U1 backwards; V0, V1, b output


def _run(codes: np.ndarray, table: np.ndarray, loop: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction for codes [time, lane]: [time, state, lane]."""
    steps, lanes = codes.shape
    states = np.empty((steps, STATE, lanes), np.float32)
    h, both = np.zeros((STATE, lanes), np.float32), np.empty((2 * STATE, lanes), np.float32)
    for t in range(steps):
        np.matmul(loop, h, out=both)
        both += table.take(codes[t], 0).T
        gate, new = both[:STATE], both[STATE:]
        if keep is not None:
            inside = (gate > 0) & (gate < 1)
        np.clip(gate, 0, 1, out=gate)
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((inside, gate.copy(), new.copy(), h))
        h = np.add(h, gate * (new - h), out=states[t])
    return states


def _back(codes, table, loop, kept, slope):
    """Gradients of one direction, from the slope of every state."""
    d_table, d_loop = np.zeros_like(table), np.zeros_like(loop)
    d_h = np.zeros_like(slope[0])
    for t in range(len(codes) - 1, -1, -1):
        inside, gate, new, before = kept[t]
        d_h = d_h + slope[t]
        d_both = np.concatenate([d_h * (new - before) * inside, d_h * gate * (1 - new * new)])
        d_loop += d_both @ before.T
        for k in range(len(d_both)):
            d_table[:, k] += np.bincount(codes[t], d_both[k], minlength=256)
        d_h = d_h * (1 - gate) + loop.T @ d_both
    return d_table, d_loop


def _softmax(x: np.ndarray, axis: int) -> np.ndarray:
    x -= x.max(axis, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis, keepdims=True)
    return x


def train_net(codes: np.ndarray, targets: np.ndarray, languages: list[str], steps: int = 300,
              lanes: int = 192, rate: float = 0.02, seed: int = 3) -> LanguageNet:
    """Fit on windows [window, time] with the language index of each."""
    rng, n = np.random.default_rng(seed), len(languages)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    w = {"E0": draw(256, 2 * STATE), "U0": draw(2 * STATE, STATE), "E1": draw(256, 2 * STATE),
         "U1": draw(2 * STATE, STATE), "V0": draw(n, STATE), "V1": draw(n, STATE),
         "b": np.zeros((n, 1), np.float32)}
    for k in ("E0", "E1"):
        w[k][:, :STATE] += 0.4
    mean, spread = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    groups = [g for g in (np.flatnonzero(targets == k) for k in range(n)) if len(g)]
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(g, max(1, lanes // len(groups))) for g in groups])
        x, want = codes[pick].T, np.zeros((n, len(pick)), np.float32)
        want[targets[pick], np.arange(len(pick))] = 1
        ahead, behind = [], []
        h0 = _run(x, w["E0"], w["U0"], ahead)
        h1 = _run(x[::-1], w["E1"], w["U1"], behind)[::-1]
        wrong = (_softmax(w["V0"] @ h0 + w["V1"] @ h1 + w["b"], 1) - want) / (len(pick) * WINDOW)
        g = {"V0": np.einsum("tnl,tsl->ns", wrong, h0), "V1": np.einsum("tnl,tsl->ns", wrong, h1),
             "b": wrong.sum((0, 2))[:, None]}
        g["E0"], g["U0"] = _back(x, w["E0"], w["U0"], ahead, w["V0"].T @ wrong)
        g["E1"], g["U1"] = _back(x[::-1], w["E1"], w["U1"], behind, (w["V1"].T @ wrong)[::-1])
        size = np.sqrt(sum((v * v).sum() for v in g.values()))
        for k, v in g.items():
            v = v * min(1, 1 / max(size, 1e-9))
            mean[k] = 0.9 * mean[k] + 0.1 * v
            spread[k] = 0.99 * spread[k] + 0.01 * v * v
            pace = rate * (1 - step / (steps + 1))
            w[k] = (w[k] - pace * (mean[k] / (1 - 0.9 ** step))
                    / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return LanguageNet(languages, w)


def position_probabilities(net: LanguageNet, codes: np.ndarray) -> np.ndarray:
    """Language probabilities of every position of codes [time, lane]."""
    w = net.weights
    h0 = _run(codes, w["E0"], w["U0"])
    h1 = _run(codes[::-1], w["E1"], w["U1"])[::-1]
    return _softmax(w["V0"] @ h0 + w["V1"] @ h1 + w["b"], 1)


def document_probabilities(net: LanguageNet, t: Texts) -> np.ndarray:
    """Mean position probabilities over the letters of each document."""
    sizes = np.diff(t.offsets)
    windows = -(-sizes // WINDOW)
    doc = np.repeat(np.arange(len(t)), windows)
    ahead = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts, ends = t.offsets[doc] + ahead * WINDOW, t.offsets[doc + 1]
    total = np.zeros((len(t), len(net.languages)))
    for lo in range(0, len(doc), LANES):
        lane = slice(lo, lo + LANES)
        at = starts[lane] + np.arange(WINDOW)[:, None]
        codes = np.where(at < ends[lane], t.data[np.minimum(at, len(t.data) - 1)], 32)
        letters = ((codes >= 97) & (codes <= 122)) | (codes >= 128)
        found = (position_probabilities(net, codes) * letters[:, None, :]).sum(0)
        for k in range(len(net.languages)):
            total[:, k] += np.bincount(doc[lane], found[k], minlength=len(t))
    return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def fit_language_net(labelled: DataFrame, max_documents: int = 2000, steps: int = 300) -> LanguageNet:
    """Learn from ``labelled`` (doc_id, text, lang); rows with a NULL in either
    are skipped.  Each language gives about ``max_documents`` divided by the
    number of languages, chosen by a hash of doc_id, and each of these one
    passage from a hashed place in its text, so the sample is bounded."""
    known = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageNet([], {})
    quota = max_documents / len(languages)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, quota / counts[k]))])
    span = 6 * WINDOW
    place = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - span, F.lit(1)))
    sample = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
              .select("lang", F.substring("text", place, F.lit(span)).alias("passage")).toPandas())
    codes, targets = [], []
    for lang, passage in zip(sample["lang"], sample["passage"]):
        data = LOWER[np.frombuffer(passage.encode(), np.uint8)]
        data = np.pad(data, (0, -len(data) % WINDOW), constant_values=32).reshape(-1, WINDOW)
        codes.append(data)
        targets += [languages.index(lang)] * len(data)
    return train_net(np.concatenate(codes).astype(np.int64), np.array(targets), languages, steps)


def identify_language(docs: DataFrame, net: LanguageNet, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, ``lang_pred`` and ``score`` (the probability of
    that language) of every document.  A NULL text, or one without a letter,
    is ``und`` with score 0; so is every text if the net knows no language."""
    shared = docs.sparkSession.sparkContext.broadcast(net)  # a few thousand weights

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for t in text_slices(batch.column("text"), lower=True):
                if len(names) > 1 and len(t.data):
                    found, rows = document_probabilities(shared.value, t), slice(t.first, t.first + len(t))
                    best[rows], score[rows] = found.argmax(1), found.max(1)
            blank = ~batch.column("lettered").to_numpy(zero_copy_only=False) | (score == 0)
            best[blank], score[blank] = len(names) - 1, 0
            yield pa.record_batch([*[batch.column(k) for k in keep], pa.array(names[best], pa.string()),
                                   pa.array(np.clip(score, 0, 1))], names=[*keep, "lang_pred", "score"])

    schema = StructType([*docs.select(*keep).schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    columns = [F.col(k) for k in dict.fromkeys([*keep, "text"])]
    return docs.select(*columns, lettered).mapInArrow(label, schema)
