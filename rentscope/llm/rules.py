"""Line-first cleaning: lines that are clutter go, and with them documents that were mostly that."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rentscope.llm.common import read_table, with_columns_by_batch

MIN_WORDS = 50              # shorter documents fail
MAX_REPEATED = 50           # percent of the words that may stand in repeated three-word windows
MAX_LOST = 0.5              # share of the word characters that a document may lose with its lines
SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
BOILERPLATE = re.compile(
    r"all rights reserved|copyright|©|licen[sc]ed under|terms of (?:use|service)|privacy policy"
    r"|cookies?\b|subscribe|sign (?:up|in)\b|log in\b|click here|enable javascript|read more", re.I)
CLUTTER = re.compile(r"(?:[!?*#$%&]{2,}|[*#$%&]+)(?=\s|$)")     # marks piled up behind a word
SENTENCE = re.compile(r"[.,;:!?…。]")


def line_fails(line: str) -> bool:
    """Whether a line is clutter rather than prose.

    Navigation: a fifth of its words are separators. Punctuation: marks are piled up behind over a
    fifth of them, or 40 words have no mark at all. Boilerplate: a stock phrase in a short line.
    """
    words = line.split()
    if not words:
        return False
    separators = sum(w in ("|", ">", "»", "•", "·", "/") for w in words)
    if separators >= 2 and 5 * separators >= len(words):
        return True
    if 5 * len(CLUTTER.findall(line)) > len(words):
        return True
    if len(words) >= 40 and not SENTENCE.search(line):
        return True
    return len(words) <= 25 and BOILERPLATE.search(line) is not None


def repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that the text has twice or more."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    at = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
    pairs = np.unique(at[:-1] * len(ids) + at[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(ids) + at[2:], return_inverse=True,
                                 return_counts=True)
    twice = np.flatnonzero(count[window] > 1)
    hit = np.zeros(len(words), bool)
    for k in range(3):
        hit[twice + k] = True
    return int(hit.sum())


def measure(text: str) -> tuple[int, int, int, int, int, bool, bool, str]:
    """The figures of one text, the two verdicts and the text without failed lines."""
    words = text.encode().split()
    n, repeated = len(words), repeated_words(words)
    chars = len(text) - sum(map(text.count, SPACE))
    seen, duplicates, kept, lost = set(), 0, [], 0
    for line in text.split("\n"):
        filled = line.strip(SPACE)
        if filled:
            duplicates += line in seen
            seen.add(line)
            if line_fails(filled):
                lost += len(line) - sum(map(line.count, SPACE))
                continue
        kept.append(line)
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED * n
    return (n, chars, sum(map(text.count, SYMBOLS)), duplicates, repeated, failed,
            not failed and lost <= MAX_LOST * chars, "\n".join(kept))


def apply_line_rules(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the figures of each whole text, ``base_failed``, ``kept`` and ``clean_text``.

    Lines that fail (``line_fails``) are left out of ``clean_text``. A document is rejected if it is
    too short or repeats itself too much (``base_failed``), or loses over half of its text. A null
    or empty text has no words and is rejected. Equal rows get equal verdicts; columns with the
    names added are replaced.
    """
    kinds = [(n, T.LongType()) for n in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [
        ("base_failed", T.BooleanType()), ("kept", T.BooleanType()), ("clean_text", T.StringType())]
    arrow = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = [measure(t or "") for t in batch.column(text).to_pylist()]
        return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(arrow)]

    return with_columns_by_batch(df, [T.StructField(n, k) for n, k in kinds], compute)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the line rules on every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return apply_line_rules(docs).drop("text", "clean_text")
