"""Score document quality with random-indexing word vectors and a small network.

Every word has a sparse random index vector; a word's meaning vector is the sum
of its neighbours' index vectors over the training texts. A document is the mean
of its words' vectors, a two-layer network turns it into a score, and a
temperature fitted on rows left out of the training calibrates that score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentistream.llm.words import blocks, pack, record_batch, text_bytes, unpack
from sentistream.session import materialize

#: A word here is a run of letters, of digits or of one other mark.
TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|([^\sA-Za-z0-9\x80-\xff])\1*")
#: Rare words count as one of the first five, by their look, and any word that repeats the one before it as the last.
SHAPES = (b"<lower>", b"<capital>", b"<upper>", b"<digits>", b"<marks>", b"<again>")
AGAIN = len(SHAPES) - 1


def shape(word: bytes) -> int:
    if word[:1].isdigit():
        return 3
    if not word[:1].isalpha() and word[0] < 128:
        return 4
    return 2 if len(word) > 1 and word.isupper() else 1 if word[:1].isupper() else 0


@dataclass
class QualityModel:
    """Word numbers and vectors, the network's layers, and the temperature."""

    words: dict[bytes, int]
    vectors: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0

    def numbers(self, text: bytes) -> np.ndarray:
        known, words = self.words, [m.group() for m in TOKEN.finditer(text)]
        return np.array([AGAIN if w == last else known[w] if w in known else shape(w) for w, last in zip(words, [b"", *words])], np.int64)

    def pooled(self, text: bytes) -> np.ndarray:
        """Mean word vector; zeros for a text without words."""
        count = np.bincount(self.numbers(text), minlength=len(self.vectors))
        used = np.flatnonzero(count)
        return count[used] @ self.vectors[used] / max(1, count.sum())

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of good quality; 0.5 from an untrained model."""
        if not self.layers:
            return np.full(len(pooled), 0.5)
        return 1 / (1 + np.exp(-np.clip(_forward(self.layers, pooled)[1] / self.temperature, -50, 50)))


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean, scale, w1, b1, w2, b2 = layers
    hidden = np.tanh((x - mean) / scale @ w1 + b1)
    return hidden, hidden @ w2 + b2


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 16, steps: int = 600, rate: float = 0.02, decay: float = 1e-4) -> list[np.ndarray]:
    """Two layers fitted by Adam on all rows at once; both classes weigh the same."""
    rng = np.random.default_rng(7)
    fixed = [x.mean(0), x.std(0) + 1e-6]
    free = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    first, second = [np.zeros_like(p) for p in free], [np.zeros_like(p) for p in free]
    z = (x - fixed[0]) / fixed[1]
    for t in range(1, steps + 1):
        h, out = _forward(fixed + free, x)
        error = weight * (1 / (1 + np.exp(-np.clip(out, -50, 50))) - y)
        back = np.outer(error, free[2]) * (1 - h**2)
        for i, g in enumerate((z.T @ back, back.sum(0), h.T @ error, error.sum(keepdims=True))):
            g = g + decay * free[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g**2
            free[i] = free[i] - rate * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
    return fixed + free


def fit_temperature(margin: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the margins that gives the labels the highest likelihood."""
    loss = lambda t: np.logaddexp(0, np.where(y == 1, -margin, margin) / t).mean()
    return float(min(np.geomspace(0.25, 16, 61), key=loss))


def index_vectors(words: list[bytes], dims: int, ones: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Place and sign of the few entries of each word's random index vector."""
    seeds = np.array([[xxhash.xxh3_64_intdigest(w, i) for i in range(ones)] for w in words], np.uint64).reshape(-1, ones)
    return (seeds % np.uint64(dims)).astype(np.int64), np.where(seeds >> np.uint64(63), 1.0, -1.0)


def word_vectors(texts: DataFrame, most_words: int, dims: int, window: int = 2) -> QualityModel:
    """Vectors of the commonest words of ``texts``, a bounded table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = Counter(m.group() for t in block["text"].to_pylist() for m in TOKEN.finditer(t))
            yield record_batch(list(found.items()), counted)

    counted = pa.schema([("word", pa.binary()), ("n", pa.int64())])
    common = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 4")
    words = [*SHAPES, *(bytes(r["word"]) for r in common.orderBy(F.desc("n"), "word").limit(most_words).collect())]
    model = QualityModel({w: i for i, w in enumerate(words)}, np.zeros((len(words), dims)))
    place, sign = index_vectors(words, dims)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) * dims)
        for block in blocks(batches, 1 << 20):
            gap = np.full(window, -1)
            ids = np.concatenate([part for t in block["text"].to_pylist() for part in (model.numbers(t), gap)])
            for step in range(1, window + 1):
                a, b = ids[:-step], ids[step:]
                both = (a >= 0) & (b >= 0)
                for word, other in ((a[both], b[both]), (b[both], a[both])):
                    for i in range(place.shape[1]):
                        total += np.bincount(word * dims + place[other, i], sign[other, i], len(total))
        yield record_batch([(pack(total),)], pa.schema([("sums", pa.binary())]))

    sums = [unpack(r["sums"], float)[0] for r in texts.mapInArrow(neighbours, "sums binary").collect()]
    vectors = reduce(np.add, sums, np.zeros(len(words) * dims)).reshape(-1, dims)
    np.put_along_axis(own := np.zeros_like(vectors), place, sign, 1)
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    model.vectors = vectors / np.maximum(norm, 1e-9) + own / 2
    return model


def train_quality_model(labelled: DataFrame, most_rows: int = 4000, most_words: int = 8000, dims: int = 64,
                        texts: DataFrame | None = None) -> QualityModel:
    """Learn from rows with doc_id, text and quality (1 good, 0 bad). ``texts`` holds the texts if ``labelled`` doesn't.

    At most ``most_rows`` rows are used, half of them of either quality where
    there are enough, chosen by a hash of doc_id; every fifth sets the
    temperature. Rows without a quality are left out, a null text counts as
    empty. Without rows of both kinds every score is 0.5.
    """
    spark = labelled.sparkSession
    order = F.xxhash64(F.lit("sample"), "doc_id")
    known = labelled if texts is None else labelled.join(texts.select("doc_id"), "doc_id", "left_semi")
    kinds = [known.where(F.col("quality") == q).select("doc_id", "quality").distinct().orderBy(order, "doc_id").limit(most_rows // 2) for q in (0, 1)]
    chosen = spark.createDataFrame([tuple(r) for k in kinds for r in k.collect()], "doc_id long, quality int")
    if texts is None:
        found = labelled.drop("quality").join(F.broadcast(chosen), "doc_id")
    else:  # only the few chosen rows travel, never all texts
        found = texts.join(F.broadcast(labelled.select("doc_id").join(F.broadcast(chosen), "doc_id")), "doc_id")
    rows = text_bytes(found, "quality").repartition(8, "doc_id")
    sample = materialize(rows, "quality-sample")
    model = word_vectors(sample, most_words, dims)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = zip(block["doc_id"].to_pylist(), block["quality"].to_pylist(), map(model.pooled, block["text"].to_pylist()), strict=True)
            yield record_batch([(i, q, v.tolist()) for i, q, v in rows], pooled)

    pooled = pa.schema([("doc_id", pa.int64()), ("quality", pa.int32()), ("vector", pa.list_(pa.float64()))])
    found = sorted(map(tuple, sample.mapInArrow(pool, "doc_id long, quality int, vector array<double>").collect()))
    x, y = np.array([r[2] for r in found]).reshape(-1, dims), np.array([r[1] for r in found], int)
    if len(set(y.tolist())) < 2:
        return model
    held = np.arange(len(y)) % 5 == 4
    model.layers = train_network(x[~held], y[~held])
    if held.any():
        model.temperature = fit_temperature(_forward(model.layers, x[held])[1], y[held])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text; a null text counts as empty, repeated rows stay."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            pooled = np.array([model.pooled(t) for t in block["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(model.scores(pooled))], names=["doc_id", "score"])

    return text_bytes(docs).mapInArrow(score, "doc_id long, score double")
