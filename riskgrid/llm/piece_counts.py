"""Token counts for SentencePiece BPE vocabularies, merged in numpy arrays.

Normalised texts fall apart into units that no piece of the vocabulary crosses.
Units not met before are laid out together in one ragged array of symbols; in
every round each unit merges its pair of lowest rank, all units at once. What
remains in a unit is its number of tokens.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm.tables import read

SPACE = "▁"            # how a vocabulary writes a space
REMEMBERED = 1 << 19        # units whose count a worker keeps
NEVER = np.iinfo(np.int64).max


class PieceCounter:
    """Counts the tokens of texts for the vocabulary in ``path``."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        m, n = self.model, self.model.vocab_size()
        plain = [i for i in range(n) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        ids = {m.id_to_piece(i): i for i in plain}
        scores = {i: m.get_score(i) for i in plain}
        rank = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.bytes_for_unknown = any(m.is_byte(i) for i in range(n))
        self.size = n
        self.letters = {ord(p): i for p, i in ids.items() if len(p) == 1}
        pairs = sorted((ids[p[:k]] * n + ids[p[k:]], rank[scores[i]], i) for p, i in ids.items()
                       for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in (zip(*pairs) if pairs else ([], [], [])))
        # Pieces of equal score are merged from the left, one at a time.
        owners = np.bincount([rank[s] for s in scores.values()], minlength=1)
        self.shared = owners > 1
        # A space starts a new unit unless some piece goes on across it.
        self.whole = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ids)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        split = [self._units(self.model.normalize(t)) if t else [] for t in texts]
        new = {u for units in split for u in units if u not in self.known}
        here = self.known
        if new:
            fresh = dict(zip(new, self._merge(list(new)).tolist()))
            if len(here) + len(fresh) <= REMEMBERED:
                here.update(fresh)
            else:
                here = here | fresh
        return [sum(map(here.__getitem__, units)) for units in split]

    def _units(self, text: str) -> list[str]:
        if self.whole:
            return [text]
        if SPACE * 2 in text or text.endswith(SPACE):
            return re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text)
        first, *rest = text.split(SPACE)
        return ([first] if first else []) + [SPACE + x for x in rest]

    def _merge(self, units: list[str]) -> np.ndarray:
        lengths = np.array([len(u) for u in units], np.int64)
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        seen, back = np.unique(codes, return_inverse=True)
        symbols = np.array([self.letters.get(int(c), -1) for c in seen], np.int64)[back]
        if self.bytes_for_unknown:
            width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        else:   # a run of unknown characters is one token
            width = np.ones(len(codes), np.int64)
        unit = np.repeat(np.arange(len(units)), lengths)
        if not self.bytes_for_unknown:
            width[1:][(symbols[1:] < 0) & (symbols[:-1] < 0) & (unit[1:] == unit[:-1])] = 0
        total = np.bincount(unit, np.where(symbols < 0, width - 1, 0), len(units)).astype(np.int64)
        rank, into = self._look_up(symbols, unit, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            size = np.diff(np.r_[first, len(unit)])
            best = np.minimum.reduceat(rank, first)
            done = best == NEVER
            total[unit[first[done]]] += size[done]
            take = (rank == np.repeat(best, size)) & (rank != NEVER)
            at = np.flatnonzero(take)
            if len(at):
                # Of pairs that overlap, and of pairs with an equal rank but another piece, the left ones go first.
                runs = np.flatnonzero(np.r_[True, np.diff(at) != 1])
                odd = (np.arange(len(at)) - np.repeat(runs, np.diff(np.r_[runs, len(at)]))) % 2 == 1
                later = np.r_[False, unit[at[1:]] == unit[at[:-1]]] & self.shared[rank[at]]
                at = at[~odd & ~later]
            symbols[at] = into[at]
            keep = np.repeat(~done, size)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            changed = np.unique(np.r_[moved[at], moved[at[at > 0]] - 1])
            symbols, unit, rank, into = symbols[keep], unit[keep], rank[keep], into[keep]
            changed = changed[changed >= 0]
            rank[changed], into[changed] = self._look_up(symbols, unit, changed)
        return total

    def _look_up(self, symbols, unit, at) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of the pairs that start at ``at``."""
        rank, into = np.full(len(at), NEVER), np.zeros(len(at), np.int64)
        if not len(self.pairs) or not len(at):
            return rank, into
        right = np.minimum(at + 1, len(symbols) - 1)
        fit = (right > at) & (unit[right] == unit[at]) & (symbols[at] >= 0) & (symbols[right] >= 0)
        pair = symbols[at] * self.size + symbols[right]
        slot = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        fit &= self.pairs[slot] == pair
        rank[fit], into[fit] = self.ranks[slot[fit]], self.merged[slot[fit]]
        return rank, into


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    """One counter per worker process, so what it has learnt serves all its tasks."""
    return PieceCounter(path)


def count_pieces(texts: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the tokens that the vocabulary file gives for ``text``, without begin or end marks.

    Null texts count as empty: 0 tokens. Other columns pass through; a column
    ``n_tokens`` is replaced. The file must be readable on every executor.
    """
    kept = [c for c in texts.columns if c != "n_tokens"]

    def count(batches):
        for batch in batches:
            counts, texts_ = [], batch["text"].tolist()
            for at in range(0, len(texts_), 256):
                counts += counter(model_path).count(texts_[at:at + 256])
            yield batch[kept].assign(n_tokens=np.array(counts, np.int64))

    schema = ", ".join([*(f"`{c}` {t}" for c, t in texts.dtypes if c in kept), "n_tokens long"])
    return texts.select(*kept).mapInPandas(count, schema)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read(spark, folder, "documents")
    texts = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return (count_pieces(texts, path).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
