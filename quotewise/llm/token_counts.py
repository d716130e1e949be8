"""Token counts: byte-pair merging of many words at once on ragged arrays."""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.pieces import SPACE, Pieces, load_pieces
from quotewise.llm.words import WordIds, sums_per_text, text_slices

WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
LONG_WORD = 256
KEPT_WORDS = 1_000_000
NO_PAIR = np.iinfo(np.int32).max


class MergeTable:
    """Which neighbouring symbols merge, in what order, and how many tokens a symbol stands for."""

    def __init__(self, pieces: Pieces) -> None:
        symbols = {text: i for i, text in enumerate(pieces.texts)}
        for char in sorted(set("".join(pieces.texts))):
            symbols.setdefault(char, len(symbols))
        order = {score: i for i, score in enumerate(sorted(set(pieces.scores), reverse=True))}
        self.size = len(symbols)
        merges = sorted(
            (symbols[text[:cut]] * self.size + symbols[text[cut:]], order[score], symbols[text])
            for text, score in zip(pieces.texts, pieces.scores, strict=True)
            for cut in range(1, len(text))
            if text[:cut] in symbols and text[cut:] in symbols
        )
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*merges, strict=True))
        chars = {ord(text): i for text, i in symbols.items() if len(text) == 1}
        self.chars = np.array(sorted(chars), np.int64)
        self.char_symbols = np.array([chars[c] for c in self.chars.tolist()], np.int64)
        self.tokens = np.ones(self.size, np.int64)
        for text, i in symbols.items():
            if i >= len(pieces.texts):
                self.tokens[i] = len(text.encode())

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; symbols below zero never merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        hit = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(hit, self.ranks[at], NO_PAIR), self.merged[at]


def count_word_tokens(words: list[str], table: MergeTable) -> np.ndarray:
    """Tokens of each word.

    All words lie behind one another in one array of symbols. Each round finds
    every word's lowest-ranked neighbouring pair, the leftmost of equals, and
    merges these pairs in all words together; words without a pair are done.
    """
    lengths = np.array([len(word) for word in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    at = np.minimum(np.searchsorted(table.chars, codes), len(table.chars) - 1)
    known = table.chars[at] == codes
    symbol = np.where(known, table.char_symbols[at], -1)
    n_bytes = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    word = np.repeat(np.arange(len(words)), lengths)
    total = np.bincount(word[~known], n_bytes[~known], len(words)).astype(np.int64)

    starts = np.cumsum(lengths) - lengths
    for i in np.flatnonzero(lengths > LONG_WORD).tolist():
        total[i] += merge_long_word(symbol[starts[i]:starts[i] + lengths[i]], table)
    short = lengths[word] <= LONG_WORD
    symbol, word = symbol[short], word[short]

    def ranked(i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging symbol i with its right neighbour in the same word."""
        j = np.minimum(i + 1, len(symbol) - 1)
        found, into = table.look_up(symbol[i], symbol[j])
        return np.where((word[i] == word[j]) & (i != j), found, NO_PAIR), into

    rank, result = ranked(np.arange(len(symbol))) if len(symbol) else (symbol, symbol)
    while len(symbol):
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        best = np.minimum.reduceat(rank, first)
        per_symbol = np.repeat(best, np.diff(np.r_[first, len(word)]))
        done = (per_symbol == NO_PAIR) & (symbol >= 0)
        total += np.bincount(word[done], table.tokens[symbol[done]], len(words)).astype(np.int64)
        lowest = np.flatnonzero((rank == per_symbol) & (rank != NO_PAIR))
        lowest = lowest[np.r_[True, word[lowest][1:] != word[lowest][:-1]]] if len(lowest) else lowest
        symbol[lowest] = result[lowest]
        keep = per_symbol != NO_PAIR
        keep[lowest + 1] = False
        moved = np.cumsum(keep) - 1
        symbol, word, rank, result = symbol[keep], word[keep], rank[keep], result[keep]
        for changed in (moved[lowest], np.maximum(moved[lowest] - 1, 0)):
            if len(changed):
                rank[changed], result[changed] = ranked(changed)
    return total


def merge_long_word(symbols: np.ndarray, table: MergeTable) -> int:
    """Tokens of one very long word, by the same merges taken from a heap, without its unknown characters."""
    symbol = symbols.tolist()
    n = len(symbol)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    ranks, results = table.look_up(symbols[:-1], symbols[1:])
    heap = [(r, i, symbol[i], symbol[i + 1], m)
            for i, (r, m) in enumerate(zip(ranks.tolist(), results.tolist(), strict=True)) if r != NO_PAIR]
    heapq.heapify(heap)
    while heap:
        _, i, left, right, merged = heapq.heappop(heap)
        j = after[i]
        if symbol[i] != left or j < 0 or symbol[j] != right:
            continue
        symbol[i], symbol[j], after[i] = merged, -2, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0:
                r, m = table.look_up(np.array([symbol[a]]), np.array([symbol[b]]))
                if r[0] != NO_PAIR:
                    heapq.heappush(heap, (int(r[0]), a, symbol[a], symbol[b], int(m[0])))
    return int(sum(table.tokens[s] for s in symbol if s >= 0))


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text, as the SentencePiece library counts them.

    Returns the key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). A null or empty text has no tokens. Every row
    is counted by itself, so repeated rows, null keys and other columns do no
    harm, and an empty table gives an empty result. No rows are shuffled.
    """
    table = MergeTable(load_pieces(model_file))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids, tokens = WordIds(), np.zeros(0, np.int64)
        for batch in batches:
            texts, counted = batch.tolist(), []
            for start, end in text_slices(texts):
                words = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts[start:end]]
                if len(ids) > KEPT_WORDS:
                    ids, tokens = WordIds(), np.zeros(0, np.int64)
                found, new = ids.number([w for of_text in words for w in of_text])
                if new:
                    tokens = np.r_[tokens, count_word_tokens(new, table)]
                counted.append(sums_per_text(tokens[found], np.array([len(w) for w in words], np.int64)))
            yield pd.Series(np.concatenate(counted) if counted else np.zeros(0, np.int64))

    whole = F.coalesce(F.col(text), F.lit(""))
    return (docs.select(F.col(key), F.octet_length(whole).cast("long").alias("n_bytes"),
                        n_tokens(whole).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
