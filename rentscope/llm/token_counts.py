"""Token counts of whole texts: byte-pair merges applied to many words at once."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from rentscope.llm.common import read_table, text_blocks, with_columns_by_batch

LIMIT = 4096                # tokens that a document may have before it counts as long
BLOCK_BYTES = 16 << 20      # text whose words are merged together, about
LONG_WORD = 512             # characters beyond which a word is merged by itself
SPACE = "▁"            # how vocabularies of pieces write a space
NEVER = np.iinfo(np.int32).max


class PieceMerges:
    """Counts a text's tokens under a sentencepiece vocabulary built by byte-pair merges.

    The library merges, again and again, the neighbours whose joint piece ranks first, the leftmost
    of equals. No piece has a space mark behind another character or holds a line break, so texts
    fall apart there into words that are merged by themselves. Equal words are merged once.
    """

    def __init__(self, model: bytes):
        self.model, self._library, self._joins = model, None, None
        library = SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(library.get_piece_size())
               if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        pieces = {library.id_to_piece(i): library.get_score(i) for i in ids}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces of this vocabulary reach across words")
        symbols = {p: i for i, p in enumerate(dict.fromkeys([*pieces, *"".join(pieces)]))}
        self.n_pieces, self.n_symbols = len(pieces), len(symbols)
        self.rank = np.unique(-np.array([*pieces.values()]), return_inverse=True)[1].astype(np.int32)
        joins = np.array([(symbols[p[:i]] * self.n_symbols + symbols[p[i:]], symbols[p])
                          for p in pieces for i in range(1, len(p))
                          if p[:i] in symbols and p[i:] in symbols], np.int64).reshape(-1, 2)
        joins = joins[joins[:, 0].argsort()]
        self.pairs, self.joined = joins[:, 0].copy(), joins[:, 1].astype(np.int32)
        single = [p for p in symbols if len(p) == 1]
        self.letters = np.array([ord(p) for p in single]), np.array([symbols[p] for p in single])

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_library": None, "_joins": None}

    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol that each pair of symbols makes, and its rank; ``NEVER`` if they make none."""
        pair = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.n_symbols + right)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        made = np.where(self.pairs[at] == pair, self.joined[at], -1)
        return made, np.where(made >= 0, self.rank[made], NEVER)

    def merged_lengths(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word; a character outside the vocabulary takes its bytes."""
        size = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        symbol_of = np.full(0x110000, -1, np.int32)
        symbol_of[self.letters[0]] = self.letters[1]
        symbol = symbol_of[letters]
        n_bytes = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
        tokens = np.where((symbol >= 0) & (symbol < self.n_pieces), 1, n_bytes).astype(np.int32)
        total, start = np.zeros(len(words), np.int64), np.cumsum(size) - size
        for i in np.flatnonzero(size > LONG_WORD).tolist():
            part = slice(start[i], start[i] + size[i])
            total[i] = self._merge_long(symbol[part].tolist(), tokens[part].tolist())
        owner = np.repeat(np.arange(len(words)), size)
        short = size[owner] <= LONG_WORD
        total += self._merge_together(symbol[short], tokens[short], owner[short], len(words))
        return total

    def _merge_together(self, symbol: np.ndarray, tokens: np.ndarray, owner: np.ndarray, n: int
                        ) -> np.ndarray:
        """Merge the first pair of lowest rank in every word, all words at once, until none has one."""
        total = np.zeros(n, np.int64)
        made, rank = self._join(symbol, np.r_[symbol[1:], -1][:len(symbol)])
        rank[np.flatnonzero(owner[1:] != owner[:-1])] = NEVER
        while len(symbol):
            start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.r_[start, len(owner)]))
            done = best == NEVER
            if done.any():
                total += np.bincount(owner[done], tokens[done], n).astype(np.int64)
                symbol, tokens, owner, made, rank, best = (
                    x[~done] for x in (symbol, tokens, owner, made, rank, best))
            at = np.flatnonzero(rank == best)
            at = at[np.r_[True, owner[at[1:]] != owner[at[:-1]]][:len(at)]]
            symbol[at], tokens[at] = made[at], 1
            left = np.ones(len(symbol), bool)
            left[at + 1] = False
            symbol, tokens, owner, made, rank = (x[left] for x in (symbol, tokens, owner, made, rank))
            at -= np.arange(len(at))            # where the merged symbols are now
            for first in (at, at[at > 0] - 1):
                second = np.minimum(first + 1, len(symbol) - 1)
                made[first], ranked = self._join(symbol[first], symbol[second])
                rank[first] = np.where((second > first) & (owner[second] == owner[first]), ranked, NEVER)
        return total

    def _merge_long(self, symbol: list[int], tokens: list[int]) -> int:
        """The same merges in one very long word, whose pairs wait in a heap."""
        joins = self._joins = self._joins or dict(zip(self.pairs.tolist(), self.joined.tolist(), strict=True))
        after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def wait(i: int, j: int) -> None:
            if i >= 0 and j < len(symbol) and symbol[i] >= 0 and symbol[j] >= 0:
                pair = symbol[i] * self.n_symbols + symbol[j]
                if pair in joins:
                    heappush(waiting, (int(self.rank[joins[pair]]), i, j, pair))

        for i in range(len(symbol) - 1):
            wait(i, i + 1)
        while waiting:
            _, i, j, pair = heappop(waiting)
            if after[i] != j or not tokens[i] or symbol[i] * self.n_symbols + symbol[j] != pair:
                continue
            symbol[i], tokens[i], tokens[j], after[i] = joins[pair], 1, 0, after[j]
            if after[i] < len(symbol):
                before[after[i]] = i
            wait(before[i], i)
            wait(i, after[i])
        return sum(tokens)

    def _words(self, text: str) -> list[str]:
        """The text as the library sees it, cut before each run of space marks and at line breaks."""
        marked = self._library.normalize(text).replace(SPACE, " " + SPACE)
        for _ in range(2):                      # join the marks of a run again
            marked = marked.replace(f"{SPACE} {SPACE}", SPACE * 2)
        return marked.replace("\n", " \n ").split(" ")

    def count(self, texts: Iterable[str]) -> list[int]:
        """The number of tokens of each text."""
        self._library = self._library or SentencePieceProcessor(model_proto=self.model)
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        found = [np.fromiter(map(number.__getitem__, self._words(t)), np.int32) for t in texts]
        length = self.merged_lengths(list(number))
        return [int(length[f].sum()) for f in found]


def count_tokens(df: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the tokens of the whole text without any begin or end mark.

    ``model`` is the content of a sentencepiece model file. A null or empty text has none; repeated
    rows get equal counts, an empty table stays empty, and a column of that name is replaced.
    """
    merges = PieceMerges(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts = [n for part in text_blocks(batch, text, BLOCK_BYTES)
                  for n in merges.count(t or "" for t in part.column(text).to_pylist())]
        return [pa.array(counts, pa.int64())]

    return with_columns_by_batch(df, [T.StructField("n_tokens", T.LongType())], compute)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``LIMIT`` tokens.

    Tokens are those of ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, model).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
