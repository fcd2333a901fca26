"""Language identification by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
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

PIECE = 128            # bytes the network reads at a time; a text is read in consecutive pieces
SAMPLE_PER_LANGUAGE = 500   # labelled documents a model learns from, for each language
SLICES = 3             # slices taken from each of them
EMBED, HIDDEN = 8, 8
UNKNOWN = "und"


class ByteTagger:
    """Two gated recurrent layers, one for each direction, that label every byte of a piece.

    Arrays are laid out (time, feature, piece), so that each gate is one contiguous block.
    """

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels

        def init(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

        self.p = {"embed": init(EMBED, 256) * 8, "out": init(len(labels), 2 * HIDDEN),
                  "out_b": np.zeros((len(labels), 1), np.float32)}
        for d in "fb":
            self.p |= {f"{d}_in": init(3 * HIDDEN, EMBED), f"{d}_state": init(3 * HIDDEN, HIDDEN),
                       f"{d}_b": np.zeros((3 * HIDDEN, 1), np.float32)}

    def _read(self, x: np.ndarray, d: str, trace: list | None = None) -> np.ndarray:
        """States after each step, in the order in which direction ``d`` meets the bytes."""
        p, h2 = self.p, 2 * HIDDEN
        given = np.matmul(p[f"{d}_in"], x) + p[f"{d}_b"]
        states = np.empty((len(x), HIDDEN, x.shape[2]), np.float32)
        h = np.zeros(states.shape[1:], np.float32)
        for t in range(len(x)):
            own = p[f"{d}_state"] @ h
            gates = np.tanh((given[t, :h2] + own[:h2]) * np.float32(0.5)) * np.float32(0.5)
            gates += np.float32(0.5)
            keep, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(given[t, h2:] + reset * own[h2:])
            if trace is not None:
                trace.append((h, gates, new, own[h2:]))
            h = new + keep * (h - new)
            states[t] = h
        return states

    def _both(self, pieces: np.ndarray, traces: dict | None = None
              ) -> tuple[np.ndarray, np.ndarray]:
        x = np.ascontiguousarray(self.p["embed"].T[pieces.T].transpose(0, 2, 1))
        sides = [self._read(x if d == "f" else x[::-1], d,
                            None if traces is None else traces.setdefault(d, [])) for d in "fb"]
        return x, np.concatenate([sides[0], sides[1][::-1]], axis=1)

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        score = np.exp(np.matmul(self.p["out"], states) + self.p["out_b"])  # small: no overflow
        return score / score.sum(axis=1, keepdims=True)

    def tag(self, pieces: np.ndarray) -> np.ndarray:
        """Summed label probabilities over the bytes of each piece (fill bytes don't count)."""
        p, h2, half = self.p, 2 * HIDDEN, np.float32(0.5)
        steps, n = pieces.shape[1], len(pieces)
        x = np.ascontiguousarray(np.take(p["embed"].T, pieces.T, axis=0).transpose(0, 2, 1))
        score = np.empty((steps, len(self.labels), n), np.float32)
        own, given = np.empty((3 * HIDDEN, n), np.float32), np.empty((3 * HIDDEN, n), np.float32)
        for d, out in (("f", p["out"][:, :HIDDEN]), ("b", p["out"][:, HIDDEN:])):
            h = np.zeros((HIDDEN, n), np.float32)
            for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
                np.matmul(p[f"{d}_in"], x[t], out=given)
                given += p[f"{d}_b"]
                np.matmul(p[f"{d}_state"], h, out=own)
                gates, new = given[:h2], given[h2:]
                gates += own[:h2]
                gates *= half
                np.tanh(gates, out=gates)
                gates *= half
                gates += half
                own[h2:] *= gates[HIDDEN:]
                new += own[h2:]
                np.tanh(new, out=new)
                h -= new
                h *= gates[:HIDDEN]
                h += new
                if d == "f":
                    np.matmul(out, h, out=score[t])
                else:
                    score[t] += out @ h
        score += p["out_b"]
        np.exp(score, out=score)
        score *= ((pieces.T > 0) / score.sum(axis=1)).astype(np.float32)[:, None]
        return score.sum(axis=0).T

    def learn(self, pieces: np.ndarray, labels: np.ndarray, steps: int = 160, size: int = 192
              ) -> None:
        """Backpropagation through time over random batches; every byte carries its label."""
        rng, step = np.random.default_rng(1), adam(self.p, 0.015)
        share = 1 / np.bincount(labels)[labels]          # each label is drawn equally often
        for _ in range(steps):
            pick = rng.choice(len(pieces), size, p=share / share.sum())
            batch, truth, traces = pieces[pick], labels[pick], {}
            x, states = self._both(batch, traces)
            wrong = self._probabilities(states)
            wrong[:, truth, np.arange(size)] -= 1
            seen = batch.T > 0
            wrong *= seen[:, None] / np.float32(max(1, seen.sum()))
            grads = {"out": np.einsum("tcb,thb->ch", wrong, states, optimize=True),
                     "out_b": wrong.sum(axis=(0, 2))[:, None]}
            back = np.matmul(self.p["out"].T, wrong)
            to_x = self._unroll("f", x, back[:, :HIDDEN], traces["f"], grads)
            to_x += self._unroll("b", x[::-1], back[::-1, HIDDEN:], traces["b"], grads)[::-1]
            flat = batch.T.ravel()
            grads["embed"] = np.stack([np.bincount(flat, to_x[:, e].ravel(), 256)
                                       for e in range(EMBED)]).astype(np.float32)
            step(grads)

    def _unroll(self, d: str, x: np.ndarray, back: np.ndarray, trace: list, grads: dict
                ) -> np.ndarray:
        state, carry = self.p[f"{d}_state"], np.float32(0)
        to_given = np.empty((len(x), 3 * HIDDEN, x.shape[2]), np.float32)
        grads[f"{d}_state"] = np.zeros_like(state)
        for t in range(len(x) - 1, -1, -1):
            before, gates, new, own = trace[t]
            keep, reset = gates[:HIDDEN], gates[HIDDEN:]
            total = back[t] + carry
            to_new = total * (1 - keep) * (1 - new * new)
            slope = gates * (1 - gates)
            to_keep = total * (before - new) * slope[:HIDDEN]
            to_reset = to_new * own * slope[HIDDEN:]
            to_given[t] = np.concatenate([to_keep, to_reset, to_new])
            to_own = np.concatenate([to_keep, to_reset, to_new * reset])
            grads[f"{d}_state"] += to_own @ before.T
            carry = total * keep + state.T @ to_own
        grads[f"{d}_in"] = np.einsum("tgb,teb->ge", to_given, x, optimize=True)
        grads[f"{d}_b"] = to_given.sum(axis=(0, 2))[:, None]
        return np.matmul(self.p[f"{d}_in"].T, to_given)


def train_language_model(examples: DataFrame, text: str = "text", lang: str = "lang",
                         key: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE
                         ) -> ByteTagger | None:
    """Learn from about ``per_language`` labelled rows a language, slices spread over each text.

    Rows without text or label teach nothing; with none left there is no model (None).
    """
    rows = (labelled_sample(examples.where(F.length(text) > 0), lang, key, per_language)
            .select(lang, F.explode(text_slices(text, key, SLICES, PIECE)).alias("slice"))
            .orderBy(lang, "slice").toArrow())
    if not rows.num_rows:
        return None
    labels, truth = np.unique(np.array(rows.column(0).to_pylist()), return_inverse=True)
    data, offsets = byte_view(rows.column(1))
    pieces = np.zeros((rows.num_rows, PIECE), np.uint8)
    for own, block in cut_pieces(data, offsets, PIECE, 1 << 40, 4096):
        pieces[own] = block
    model = ByteTagger([str(x) for x in labels])
    model.learn(pieces, truth)
    return model


def identify_language(df: DataFrame, model: ByteTagger | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``: the likeliest language of each whole text.

    The network labels every byte; the mean of the byte probabilities is the document's. A text
    that is null, empty or without a letter is ``und`` with score 0, and so is every text when
    there is no model. Repeated rows get equal answers; columns of these two names are replaced.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column(text)
        data, offsets = byte_view(column)
        total = np.zeros((len(column), len(model.labels) if model else 1))
        for own, pieces in cut_pieces(data, offsets, PIECE, PIECE, 1024) if model else ():
            tags = model.tag(pieces)
            for c in range(tags.shape[1]):
                total[:, c] += np.bincount(own, tags[:, c], len(column))
        letters = pa.compute.match_substring_regex(column.fill_null(""), r"\p{L}")
        known = letters.to_numpy(zero_copy_only=False) & (total.sum(axis=1) > 0)
        share = total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-9)
        best = total.argmax(axis=1)
        return [pa.array([model.labels[b] if k else UNKNOWN
                          for b, k in zip(best.tolist(), known.tolist(), strict=True)], pa.string()),
                pa.array(np.where(known, np.minimum(share, 1.0), 0.0))]

    return with_columns_by_batch(df, [T.StructField("lang_pred", T.StringType()),
                                      T.StructField("score", T.DoubleType())], compute)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return (identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
