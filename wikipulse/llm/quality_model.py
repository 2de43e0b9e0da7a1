"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence is what it is made of (symbols, upper
case, digits, punctuation, words said twice) and what the lines before and after it are made of;
the chain adds how labels follow each other.  Forward-backward marginals,
weighted by the lengths of the lines, give the document's quality, and a
logistic curve maps that to the probability of a good label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.llm.buffers import hash_words, text_blocks
from wikipulse.sources.tables import read_table

#: Upper bound on the labelled documents that the model is fitted on.
MAX_TRAINING_DOCUMENTS = 4000
STEPS = 300
N_FEATURES = 10


def _byte_classes() -> np.ndarray:
    table = np.full(256, 7, np.uint8)  # letters beyond ASCII and all else
    for k, chars in enumerate([b"#*$%&|<>=~^_{}[]\\@", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:'\"()-",
                               b" \t\r\n", b"abcdefghijklmnopqrstuvwxyz"]):
        table[np.frombuffer(chars, np.uint8)] = k
    return table


BYTE_CLASS = _byte_classes()


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, lengths, n_lines)``: a row for each line, with its byte length, and lines per text.

    An empty text has no lines.
    """
    blocks = [_block_features(data, offsets) for _, data, offsets in text_blocks(column)]
    return tuple(np.concatenate(x) for x in zip(*blocks)) if blocks else _block_features(np.zeros(0, np.uint8), np.zeros(1, int))


def _block_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    after_breaks = np.flatnonzero(data == 10) + 1
    starts = np.union1d(filled, after_breaks[after_breaks < len(data)]).astype(np.int64)
    n_lines = np.searchsorted(starts, offsets[1:]) - np.searchsorted(starts, offsets[:-1])
    lengths = np.diff(np.append(starts, len(data)))
    if not len(starts):
        return np.zeros((0, 3 * N_FEATURES), np.float32), lengths, n_lines
    kinds = BYTE_CLASS[data]
    share = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int32) for k in range(7)], 1) / lengths[:, None]
    words, word_starts, _, _ = hash_words(data, offsets)
    line = np.searchsorted(starts, word_starts, "right") - 1
    again = line[1:][(words[1:] == words[:-1]) & (line[1:] == line[:-1])]
    again = np.bincount(again, minlength=len(starts)) / np.maximum(np.bincount(line, minlength=len(starts)), 1)
    own = np.column_stack([np.ones(len(starts)), np.log1p(lengths) / 5, np.minimum(1, 5 * share), again]).astype(np.float32)
    first = np.zeros(len(starts), bool)
    first[np.searchsorted(starts, filled)] = True
    before = np.where(first[:, None], 0, np.roll(own, 1, 0))
    after = np.where(np.roll(first, -1)[:, None], 0, np.roll(own, -1, 0))
    return np.concatenate([own, before, after], 1), lengths, n_lines


@dataclass
class LineModel:
    """Weights for "good" against "bad", label transitions, and the final curve."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float = 0.0
    shift: float = 0.0

    def chains(self, u: np.ndarray, n_lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log odds of every line; ``u`` is each line's own evidence.

        All texts advance together, one line at a time, the longest first.
        """
        t, add = self.transitions, np.logaddexp
        order = np.argsort(-n_lines, kind="stable")
        firsts, sorted_n = (np.cumsum(n_lines) - n_lines)[order], n_lines[order]
        forward, backward = u.astype(np.float64), np.zeros(len(u))
        active = [int(np.searchsorted(-sorted_n, -k)) for k in range(int(sorted_n[0]) if len(sorted_n) else 0)]
        for k in range(1, len(active)):
            at = firsts[:active[k]] + k
            a = forward[at - 1]
            forward[at] += add(a + t[1, 1], t[0, 1]) - add(a + t[1, 0], t[0, 0])
        for k in range(len(active) - 1, 0, -1):
            at = firsts[:active[k]] + k
            b = u[at] + backward[at]
            backward[at - 1] = add(t[1, 1] + b, t[1, 0]) - add(t[0, 1] + b, t[0, 0])
        return forward, backward

    def quality(self, features: np.ndarray, lengths: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
        """Log odds of the length-weighted share of good lines; 0 for a text without lines."""
        forward, backward = self.chains(features @ self.weights, n_lines)
        good = _sigmoid(forward + backward) * lengths
        text = np.repeat(np.arange(len(n_lines)), n_lines)
        total = np.bincount(text, lengths, len(n_lines))
        share = np.where(total > 0, np.bincount(text, good, len(n_lines)) / np.maximum(total, 1), 0.5)
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, features: np.ndarray, lengths: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.quality(features, lengths, n_lines) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _climb(gradient, x: np.ndarray, steps: int, rate: float = 0.1) -> np.ndarray:
    """Gradient ascent with per-weight step sizes (Adam)."""
    m, v = np.zeros_like(x), np.zeros_like(x)
    for k in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x = x + rate * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
    return x


def fit(features: np.ndarray, lengths: np.ndarray, n_lines: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximum-likelihood weights; every line of a text carries the text's label.

    Without texts of both labels, the model gives every text the score 0.5.
    """
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    labels, filled = labels.astype(float), n_lines > 0
    if len(set(labels[filled])) < 2:
        return model
    text = np.repeat(np.arange(len(n_lines)), n_lines)
    weight, y = (1 / np.maximum(n_lines, 1))[text], labels[text]
    pair = np.flatnonzero(text[1:] == text[:-1])
    n = filled.sum()

    def gradient(x: np.ndarray) -> np.ndarray:
        model.weights, model.transitions = x[:-4], x[-4:].reshape(2, 2)
        u = features @ model.weights
        forward, backward = model.chains(u, n_lines)
        node = features.T @ (weight * (y - _sigmoid(forward + backward)))
        a, b = forward[pair], (u + backward)[pair + 1]
        joint = np.stack([model.transitions[i, j] + i * a + j * b for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(0))
        joint /= joint.sum(0)
        seen = np.stack([1 - y[pair], 0 * y[pair], 0 * y[pair], y[pair]])
        return np.concatenate([node, (seen - joint) @ weight[pair]]) / n - 1e-3 * x

    best = _climb(gradient, np.zeros(features.shape[1] + 4), STEPS)
    model.weights, model.transitions = best[:-4], best[-4:].reshape(2, 2)
    q = model.quality(features, lengths, n_lines)

    def curve(x: np.ndarray) -> np.ndarray:
        rest = labels - _sigmoid(x[0] * q + x[1])
        return np.array([(rest * q)[filled].mean(), rest[filled].mean()]) - 1e-3 * x

    model.slope, model.shift = _climb(curve, np.zeros(2), 2 * STEPS)
    return model


def train(documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> LineModel:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null are left
    out, and of contradicting labels the worse one holds.  Features, not texts,
    come to the driver.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, lengths, n_lines = line_features(batch.column("text"))
            ends = np.cumsum(n_lines)
            yield pa.RecordBatch.from_pylist([
                {"quality": label.as_py(), "x": x[end - n:end].astype(np.float32).tobytes(),
                 "lengths": lengths[end - n:end].astype(np.int64).tobytes()}
                for label, n, end in zip(batch.column("quality"), n_lines, ends)],
                pa.schema([("quality", pa.int32()), ("x", pa.binary()), ("lengths", pa.binary())]))

    rows = sorted(texts.mapInArrow(features, "quality int, x binary, lengths binary").collect())
    lengths = [np.frombuffer(r.lengths, np.int64) for r in rows]
    x = np.frombuffer(b"".join(bytes(r.x) for r in rows), np.float32).reshape(-1, 3 * N_FEATURES)
    return fit(x, np.concatenate([np.zeros(0, np.int64), *lengths]), np.array([len(n) for n in lengths], np.int64),
               np.array([r.quality for r in rows], int))


def score_documents(documents: DataFrame, model: LineModel) -> DataFrame:
    """``(doc_id, score)`` for every row; null and empty texts get the score of no evidence."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(*line_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(documents: DataFrame, model: LineModel, min_score: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``min_score``, unchanged."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(*line_features(batch.column("text"))) >= min_score))

    return documents.mapInArrow(keep, documents.schema)


def held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every stored document: ``(doc_id, held_out, score, predicted)``."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_documents(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
