"""Score texts by quality: random-indexing word vectors, pooled per document, and a two-layer network.

Every word has a sparse random index vector.  Its word vector is the sum of its neighbours' index
vectors over the whole corpus.  Words share a fixed number of rows by hash, so the table of vectors
stays small enough to send to every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideload.llm.staging import staged

WORDS, DIMS, WINDOW = 1 << 14, 32, 2
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordRows(dict):
    """Rows of a word's letters and of its marks, packed in one number; 0 stands for none."""

    def __missing__(self, word: str) -> int:
        letters = word.strip(_MARKS)
        marks = word[len(word.rstrip(_MARKS)):] if letters else word
        if len(letters) > 1 and letters.isupper():
            marks += "^"
        rows = [1 + zlib.crc32(p.encode()) % (WORDS - 1) if p else 0 for p in (letters.lower(), "mark " + marks if marks else "")]
        if len(self) > 500_000:
            self.clear()
        self[word] = rows[0] * WORDS + rows[1]
        return self[word]


def _word_rows(text: str | None, known: WordRows) -> np.ndarray:
    words = (text or "").split()
    packed = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    rows = np.stack([packed // WORDS, packed % WORDS], axis=1).ravel()
    return rows[rows > 0]


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the two entries of each row's index vector; row 0 has none."""
    rng = np.random.default_rng(11)
    places, signs = rng.integers(0, DIMS, (WORDS, 2)), rng.choice([-1.0, 1.0], (WORDS, 2))
    signs[0] = 0
    return places, signs


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The unit word vectors of a corpus, from the contexts of all its words."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (places, signs) = WordRows(), _index_vectors()
        sums = np.zeros(WORDS * DIMS)
        apart = np.zeros(WINDOW, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                texts = batch.column(0).slice(at, 1000).to_pylist()
                rows = np.concatenate([x for t in texts for x in (_word_rows(t, known), apart)])
                for d in range(1, WINDOW + 1):
                    for word, context in ((rows[:-d], rows[d:]), (rows[d:], rows[:-d])):
                        for k in range(2):
                            sums += np.bincount(word * DIMS + places[context, k], signs[context, k], WORDS * DIMS)
        sums = sums.reshape(WORDS, DIMS)
        used = np.flatnonzero(np.abs(sums).sum(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(sums[used, d]) for d in range(DIMS))], names=["word", *(f"d{d}" for d in range(DIMS))])

    columns = [f"d{d}" for d in range(DIMS)]
    summed = docs.select("text").mapInArrow(contexts, "word long, " + ", ".join(f"{c} double" for c in columns)).groupBy(
        "word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    vectors = np.zeros((WORDS, DIMS))
    vectors[summed["word"].to_numpy(np.int64)] = summed[columns].to_numpy()
    vectors[0] = 0
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray, known: WordRows) -> np.ndarray:
    """For each whole text the mean and spread of its word vectors and the log of its length; zeros without words."""
    out = np.zeros((len(texts), 2 * DIMS + 1), np.float32)
    for i, text in enumerate(texts):
        rows = _word_rows(text.as_py(), known)
        if len(rows):
            own = vectors[rows]
            out[i, :DIMS], out[i, DIMS:2 * DIMS], out[i, -1] = own.mean(0), own.std(0), np.log1p(len(rows))
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``sample`` documents, those whose doc_ids have the least hashes."""
    known = staged(labels, "known-labels")
    # Only about as many labels as will be used go on: few enough to be sent to every task.
    share = min(1.0, 1.2 * sample / max(known.count(), 1))
    if share < 1:
        known = staged(known.where(F.xxhash64("doc_id") < int((2 * share - 1) * (1 << 63))), "sampled-labels")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(known, "doc_id").select("doc_id", "quality", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordRows()
        for batch in batches:
            pooled = pa.array([r.tobytes() for r in pool(batch.column(2), vectors, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pooled], names=["doc_id", "quality", "features"])

    learned = texts.mapInArrow(features, "doc_id long, quality double, features binary").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample).toPandas()
    return _matrix(learned["features"]) if len(learned) else np.empty((0, 2 * DIMS + 1)), learned["quality"].to_numpy()


class TwoLayerNetwork:
    """One hidden layer with rectified units; a temperature fitted on rows held back calibrates the scores."""

    def fit(self, x: np.ndarray, y: np.ndarray, hidden: int = 48, epochs: int = 60, rate: float = 3e-3) -> TwoLayerNetwork:
        rng = np.random.default_rng(13)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        back = rng.random(len(x)) < 0.15
        x, held_x, y, held_y = x[~back], x[back], y[~back], y[back]
        x = (x - self.mean) / self.scale
        self.temperature = 1.0
        w = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
             rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
        first, second, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
                inner = np.maximum(x[rows] @ w[0] + w[1], 0)
                error = (_sigmoid(inner @ w[2] + w[3]) - y[rows]) / max(1, len(rows))
                back_error = np.outer(error, w[2]) * (inner > 0)
                slopes = [x[rows].T @ back_error + 1e-4 * w[0], back_error.sum(0), inner.T @ error, error.sum(keepdims=True)]
                step += 1
                for p, g, m, v in zip(w, slopes, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.weights = w
        if len(held_x):
            logits, temperatures = self._logits(held_x), np.geomspace(0.25, 8, 60)
            loss = [np.logaddexp(0, np.where(held_y > 0, -1, 1) * logits / t).mean() for t in temperatures]
            self.temperature = float(temperatures[int(np.argmin(loss))])
        return self

    def _logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum((x - self.mean) / self.scale @ a + b, 0) @ c + d

    def predict(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logits(x) / self.temperature)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _matrix(features: pd.Series | list) -> np.ndarray:
    return np.frombuffer(b"".join(features), np.float32).reshape(len(features), -1).astype(float)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 20_000,
                  keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, and its columns named in ``keep``.

    ``labels`` has ``doc_id, quality``.  Documents whose crc32 of the doc_id is a multiple of five are
    held out: their labels are never read.  The network learns from at most ``sample`` other labelled
    documents, picked by hash; the word vectors come from all texts.  A null text counts as empty and
    has a score too.  Without any label, every score is 0.5.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    vectors = word_vectors(docs)
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("quality")).where(
        ~held_out & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    x, y = labelled_sample(docs, known, vectors, sample)
    network = TwoLayerNetwork().fit(x, y) if len(y) else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordRows()
        for batch in batches:
            features = pool(batch.column(1), vectors, words).astype(float)
            scores = network.predict(features) if network else np.full(len(features), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), *batch.columns[2:]], names=["doc_id", "score", *keep])

    rows = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    fields = T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType()), *rows.schema[2:]])
    return rows.mapInArrow(score, fields).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), *keep)
