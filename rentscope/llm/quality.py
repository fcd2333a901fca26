"""Quality classification by a convolutional network over the bytes of a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.llm.common import (
    adam,
    byte_view,
    cut_pieces,
    held_out,
    labelled_sample,
    read_table,
    text_slices,
    with_columns_by_batch,
)

CHUNK, STEP = 256, 240      # bytes of a chunk, and from one chunk's start to the next
WIDTH, STRIDE = 8, 2        # bytes that a filter sees, and between its positions
EMBED, FILTERS, HIDDEN = 6, 24, 16
SAMPLE_PER_LABEL = 1500     # labelled documents a model learns from, for each label
SLICES = 6                  # chunks taken from each of them
KEEP_FROM = 0.3             # a document is kept from this score on


class ByteConvolution:
    """Filters over bytes, the strongest answer in each chunk, then the strongest in the document.

    Each chunk's filter answers pass through a hidden layer before the second maximum, so that one
    bad stretch of a long document can show.
    """

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)

        def init(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"embed": init(256, EMBED) * 8, "filters": init(WIDTH * EMBED, FILTERS),
                  "filters_b": np.zeros(FILTERS, np.float32), "hidden": init(FILTERS, HIDDEN),
                  "hidden_b": np.zeros(HIDDEN, np.float32), "out": init(HIDDEN, 1)[:, 0],
                  "out_b": np.zeros(1, np.float32)}

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """The embedded bytes under the filters: chunk, position, width x embedding."""
        seen = np.lib.stride_tricks.sliding_window_view(chunks, WIDTH, axis=1)[:, ::STRIDE]
        return np.take(self.p["embed"], seen, axis=0).reshape(len(chunks), seen.shape[1], -1)

    def _answers(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        windows = self._windows(chunks)
        return windows, *self._pool(windows @ self.p["filters"])

    @staticmethod
    def _pool(answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        where = answers.argmax(axis=1)
        return where, np.take_along_axis(answers, where[:, None], axis=1)[:, 0]

    def read(self, chunks: np.ndarray) -> np.ndarray:
        """What the hidden layer says of each chunk."""
        top = (self._windows(chunks) @ self.p["filters"]).max(axis=1) + self.p["filters_b"]
        return np.maximum(np.maximum(top, 0) @ self.p["hidden"] + self.p["hidden_b"], 0)

    def combine(self, said: np.ndarray) -> np.ndarray:
        """The probability of label 1, from each document's strongest hidden answers."""
        return 1 / (1 + np.exp(-np.clip(said @ self.p["out"] + self.p["out_b"], -30, 30)))

    def learn(self, chunks: np.ndarray, labels: np.ndarray, passes: int = 12, size: int = 48
              ) -> None:
        """Gradient descent on whole documents; ``chunks`` is (document, chunk, byte)."""
        rng, p = np.random.default_rng(5), self.p
        step = adam(p, 0.006)
        for _ in range(passes):
            order = rng.permutation(len(chunks))
            for i in range(0, len(order), size):
                pick = order[i:i + size]
                batch = chunks[pick].reshape(-1, chunks.shape[2])
                windows, where, top = self._answers(batch)
                top = top + p["filters_b"]
                lit = np.maximum(top, 0)
                hidden = np.maximum(lit @ p["hidden"] + p["hidden_b"], 0)
                each = hidden.reshape(len(pick), -1, HIDDEN)
                best = each.argmax(axis=1)
                said = np.take_along_axis(each, best[:, None], axis=1)[:, 0]
                wrong = ((self.combine(said) - labels[pick]) / len(pick)).astype(np.float32)
                to_each = np.zeros_like(each)
                np.put_along_axis(to_each, best[:, None],
                                  ((said > 0) * wrong[:, None] * p["out"])[:, None], axis=1)
                to_hidden = to_each.reshape(-1, HIDDEN)
                to_top = (to_hidden @ p["hidden"].T) * (top > 0)
                under = windows[np.arange(len(batch))[:, None], where]     # chunk, filter, window
                to_window = to_top[:, :, None] * p["filters"].T
                starts = where[:, :, None] * STRIDE + np.arange(WIDTH)
                bytes_under = np.take_along_axis(batch[:, None], starts, axis=2).ravel()
                flat = to_window.reshape(-1, EMBED)
                step({"out": said.T @ wrong, "out_b": wrong.sum(keepdims=True),
                      "hidden": lit.T @ to_hidden, "hidden_b": to_hidden.sum(axis=0),
                      "filters": np.einsum("bf,bfw->wf", to_top, under, optimize=True),
                      "filters_b": to_top.sum(axis=0),
                      "embed": np.stack([np.bincount(bytes_under, flat[:, e], 256)
                                         for e in range(EMBED)], axis=1).astype(np.float32)})


def train_quality_model(examples: DataFrame, text: str = "text", label: str = "quality",
                        key: str = "doc_id", per_label: int = SAMPLE_PER_LABEL
                        ) -> ByteConvolution | None:
    """Learn from about ``per_label`` rows of each label (0 or 1), chunks spread over each text.

    Rows without text or label teach nothing; with none left there is no model (None).
    """
    return _learn_from(labelled_sample(examples.where(F.length(text) > 0), label, key, per_label)
                       .select(F.col(label).alias("label"), F.col(key).alias("key"),
                               F.col(text).alias("text")))


def _learn_from(sample: DataFrame) -> ByteConvolution | None:
    """A model from all rows (label, key, text) of a small sample."""
    rows = (sample.where(F.length("text") > 0)
            .select(F.col("label").cast("double"), "key",
                    text_slices("text", "key", SLICES, CHUNK).alias("slices"))
            .orderBy("key", "slices", "label").toArrow())
    if not rows.num_rows:
        return None
    data, offsets = byte_view(rows.column("slices").combine_chunks().flatten())
    chunks = np.zeros((rows.num_rows * SLICES, CHUNK), np.uint8)
    for own, block in cut_pieces(data, offsets, CHUNK, 1 << 40, 4096):
        chunks[own] = block
    model = ByteConvolution()
    model.learn(chunks.reshape(-1, SLICES, CHUNK), rows.column("label").to_numpy())
    return model


def _scores(model: ByteConvolution | None, column: pa.Array) -> np.ndarray:
    data, offsets = byte_view(column)
    said = np.zeros((len(column), HIDDEN), np.float32)
    for own, chunks in cut_pieces(data, offsets, CHUNK, STEP, 256) if model else ():
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        strongest = np.maximum.reduceat(model.read(chunks), first, axis=0)
        said[own[first]] = np.maximum(said[own[first]], strongest)
    score = model.combine(said).astype(np.float64) if model else np.full(len(column), 0.5)
    return np.where(np.diff(offsets) > 0, score, 0.0)


def score_quality(df: DataFrame, model: ByteConvolution | None, text: str = "text") -> DataFrame:
    """Add ``score`` (probability of label 1, from the whole text) and ``predicted`` (0 or 1).

    A null or empty text has no chunk and gets score 0. Without a model every other text gets 0.5.
    Repeated rows get equal answers; columns of these two names are replaced.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        score = _scores(model, batch.column(text))
        return [pa.array(score), pa.array((score >= KEEP_FROM).astype(np.int32))]

    return with_columns_by_batch(df, [T.StructField("score", T.DoubleType()),
                                      T.StructField("predicted", T.IntegerType())], compute)


def keep_good(df: DataFrame, model: ByteConvolution | None, text: str = "text") -> DataFrame:
    """The rows whose text scores at least ``KEEP_FROM``, with all their columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(text)) >= KEEP_FROM))

    return df.mapInArrow(run, df.schema)


def fit_on_labelled_documents(docs: DataFrame, labels: DataFrame) -> ByteConvolution | None:
    """A model from the labelled four fifths of the documents; labels join by document id.

    The sample is drawn from the labels alone, about ``SAMPLE_PER_LABEL`` ids for each, so that the
    texts are scanned for these ids and not shuffled.
    """
    known = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    chosen = labelled_sample(known, "quality", "doc_id", SAMPLE_PER_LABEL)
    return _learn_from(docs.join(F.broadcast(chosen), "doc_id")
                       .select(F.col("quality").alias("label"), F.col("doc_id").alias("key"), "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, folder, "documents")
    model = fit_on_labelled_documents(docs, read_table(spark, folder, "labels"))
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier doesn't reject, unchanged."""
    return keep_good(docs, fit_on_labelled_documents(docs, read_table(spark, folder, "labels")))
