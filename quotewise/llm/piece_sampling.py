"""SentencePiece encoding with sampled segmentations, and lossless decoding."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.llm.pieces import SPACE, Pieces, load_pieces
from quotewise.llm.words import WordIds

#: A literal piece mark in a text is spelled in bytes, as its piece would decode to a space.
WORD = re.compile(f" *[^ \n{SPACE}]+| +|[\n{SPACE}]")
KEPT_EDGES = 2_000_000
SLICE_CHARS = 250_000
DECODED_ROWS = 250
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceWeights:
    """The beginnings of all pieces as sorted hashes, with id and log weight where one is a whole piece.

    Pieces of a byte-pair model have ranks but no probabilities; frequencies
    fall about as one over the rank, so that is a piece's weight.
    """

    LEADING_BITS = 18

    def __init__(self, pieces: Pieces, sharpness: float) -> None:
        ranked = {score: i for i, score in enumerate(sorted(set(pieces.scores), reverse=True))}
        weight = (-sharpness * np.log([ranked[s] + 2.0 for s in pieces.scores])).tolist()
        found: dict[int, tuple[str, int, float]] = {}
        for text, piece, w in zip(pieces.texts, pieces.ids, weight, strict=True):
            text, h = text.replace(SPACE, " "), 0
            for i, char in enumerate(text):
                h = (h + ord(char) + 1) * int(STEP) % 2**64
                begun = found.setdefault(h, (text[:i + 1], -1, 0.0))
                if begun[0] != text[:i + 1]:
                    raise ValueError(f"pieces beginning {begun[0]!r} and {text[:i + 1]!r} have the same hash")
            found[h] = (text, piece, w)
        self.longest = max(map(len, pieces.texts))
        self.hashes = np.array(sorted(found), np.uint64)
        # Where the hashes with the same leading bits begin: most of these groups have one hash or none.
        self.begins = np.searchsorted(self.hashes, np.arange(2**self.LEADING_BITS, dtype=np.uint64) << np.uint64(64 - self.LEADING_BITS))
        self.ids = np.array([found[h][1] for h in self.hashes.tolist()], np.int32)
        self.weights = np.array([found[h][2] for h in self.hashes.tolist()])
        self.byte_weight = min(weight) - 10 * sharpness

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash the place of the first one that is not smaller, or the last place."""
        last = len(self.hashes) - 1
        at = np.minimum(self.begins[(hashes >> np.uint64(64 - self.LEADING_BITS)).astype(np.int64)], last)
        low = np.flatnonzero(self.hashes[at] < hashes)
        while len(low):
            at[low] += 1
            low = low[at[low] < last + 1]
            low = low[self.hashes[at[low]] < hashes[low]]
        return np.minimum(at, last)


class Lattices:
    """For each distinct word, the pieces that can end at each of its characters and their sampling odds.

    ``odds`` holds, node after node, the running share of its pieces, the longest
    and mostly likeliest piece first, so that a draw is found within a step or two.
    """

    def __init__(self, pieces: PieceWeights) -> None:
        self.pieces, self.words = pieces, WordIds()
        self.last_node, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.odds, self.tokens, self.steps = np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.first_edge = np.zeros(0, np.int64)

    def edges(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece found in the words: last character, length, token and log weight, longest first."""
        table, ends, steps, rows = self.pieces, [], [], []
        start, h, single = np.arange(len(codes)), np.zeros(len(codes), np.uint64), np.zeros(len(codes), bool)
        for k in range(table.longest):
            inside = left[start] > k
            start, h = start[inside], h[inside]
            h = (h + codes[start + k].astype(np.uint64) + np.uint64(1)) * STEP
            at = table.find(h)
            begun = table.hashes[at] == h
            start, h, at = start[begun], h[begun], at[begun]
            whole = table.ids[at] >= 0
            ends.append(start[whole] + k)
            rows.append(at[whole])
            steps.append(np.full(len(ends[-1]), k + 1, np.int32))
            if k == 0:
                single[ends[0]] = True
        spelled = np.flatnonzero(~single)
        rows = np.concatenate(rows[::-1])
        return (np.r_[np.concatenate(ends[::-1]), spelled], np.r_[np.concatenate(steps[::-1]), np.ones(len(spelled), np.int32)],
                np.r_[table.ids[rows], (-codes[spelled] - 1).astype(np.int32)],
                np.r_[table.weights[rows], np.full(len(spelled), table.byte_weight)])

    def add(self, words: list[str]) -> None:
        """Forward filtering: the total weight of all segmentations up to every character of each new word."""
        lengths = np.array([len(w) for w in words], np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(codes)) - np.repeat(first, lengths)
        end, step, token, weight = self.edges(codes, np.repeat(lengths, lengths) - place)
        order = np.argsort(end, kind="stable")
        end, step, token, weight = end[order], step[order], token[order], weight[order]
        new = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
        depth = place.astype(np.min_scalar_type(int(lengths.max())))[end]
        by_depth = np.argsort(depth, kind="stable")
        total = np.zeros(len(codes) + 1)
        rounds = np.r_[0, np.cumsum(np.bincount(depth))].tolist()
        for i, (a, b) in enumerate(zip(rounds[:-1], rounds[1:], strict=True)):
            edge = by_depth[a:b]
            node, back = end[edge], step[edge]
            value = weight[edge] + np.where(back > i, 0.0, total[node - back])
            begin = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            sizes = np.diff(np.r_[begin, b - a])
            top = np.maximum.reduceat(value, begin)
            total[node[begin]] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, sizes)), begin))
            weight[edge] = np.exp(value - total[node])
        share = np.cumsum(weight)
        sizes = np.diff(np.r_[new, len(end)])
        share = np.clip(share - np.repeat(np.r_[0.0, share][new], sizes), 0.0, 1.0)
        share[new + sizes - 1] = 1.0
        self.last_node = np.r_[self.last_node, len(self.first_edge) + first + lengths - 1]
        self.first_edge = np.r_[self.first_edge, len(self.odds) + new]
        self.odds = np.r_[self.odds, share]
        self.tokens, self.steps = np.r_[self.tokens, token], np.r_[self.steps, step]
        self.lengths = np.r_[self.lengths, lengths]

    def sample(self, word: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward sampling: walk every word from its end, drawing one piece a step; tokens and tokens per word."""
        node, left = self.last_node[word], self.lengths[word].copy()
        row, drawn, rounds = np.arange(len(word)), [], []
        seed, count = seeds, np.zeros(len(word), np.int64)
        while len(row):
            seed = mix(seed + STEP)
            uniform = (seed >> np.uint64(11)).astype(np.float64) * 2.0**-53
            edge = self.first_edge[node]
            low = np.flatnonzero(self.odds[edge] <= uniform)
            while len(low):
                edge[low] += 1
                low = low[self.odds[edge[low]] <= uniform[low]]
            drawn.append(self.tokens[edge])
            rounds.append(row)
            count[row] += 1
            step = self.steps[edge]
            left = left - step
            on = left > 0
            row, node, left, seed = row[on], (node - step)[on], left[on], seed[on]
        out, end = np.empty(int(count.sum()), np.int64), np.cumsum(count)
        for i, (row, token) in enumerate(zip(rounds, drawn, strict=True)):
            out[end[row] - 1 - i] = token
        return out, count


def spell_unknown(tokens: np.ndarray, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece (negative numbers) by byte tokens; also how many tokens each entry became."""
    sizes = np.ones(len(tokens), np.int64)
    unknown = np.flatnonzero(tokens < 0)
    if not len(unknown):
        return tokens, sizes
    spelled = [chr(c).encode() for c in (-tokens[unknown] - 1).tolist()]
    sizes[unknown] = [len(b) for b in spelled]
    out = np.repeat(tokens, sizes)
    out[np.repeat(tokens < 0, sizes)] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64) + first_byte
    return out, sizes


def slices_by_bytes(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about ``size`` bytes; a longer text is its own run, and no texts are one empty run."""
    lengths = pc.binary_length(texts).to_numpy()
    run = (np.cumsum(lengths) - lengths) // size
    cuts = np.flatnonzero(run[1:] != run[:-1]) + 1
    yield from itertools.pairwise([0, *cuts.tolist(), len(texts)])


def sample_pieces(docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0,
                  key: str = "doc_id", text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into``: each whole text as ids of a sampled segmentation into the model's pieces.

    Pieces are drawn in proportion to the weight of the segmentations that hold
    them; ``sharpness`` above 1 favours the likeliest ones. The draw depends on
    the row's key and text and on ``seed`` alone, so reruns agree on any cluster. A null or
    empty text has an empty list. Rows with a null key share one seed, repeated
    rows get equal lists, and an existing column named ``into`` is replaced.
    """
    pieces = load_pieces(model_file)
    weights = PieceWeights(pieces, sharpness)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattices = Lattices(weights)
        for row_seeds, texts in batches:
            seeds = row_seeds.to_numpy().view(np.uint64)
            for start, end in slices_by_bytes(texts, SLICE_CHARS):
                if len(lattices.odds) > KEPT_EDGES:
                    lattices = Lattices(weights)
                words = [WORD.findall(" " + t) if t else [] for t in texts[start:end].to_pylist()]
                sizes = np.array([len(w) for w in words], np.int64)
                found, new = lattices.words.number([w for of_text in words for w in of_text])
                if new:
                    lattices.add(new)
                place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                tokens, counts = lattices.sample(found, mix(np.repeat(seeds[start:end], sizes) + place.astype(np.uint64) * STEP))
                tokens, spelled = spell_unknown(tokens, pieces.first_byte)
                ends = np.r_[0, np.cumsum(spelled)][np.r_[0, np.cumsum(counts)]][np.r_[0, np.cumsum(sizes)]]
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.astype(np.int32)))

    return docs.withColumn(into, encode(F.xxhash64(F.col(key), F.lit(seed)), F.coalesce(F.col(text), F.lit(""))))


def decode_pieces(tokens: str | Column, model_file: str) -> Column:
    """The text that a list of piece ids stands for; null for a null list."""
    pieces = load_pieces(model_file)
    spelled = {i: text.replace(SPACE, " ").encode() for i, text in zip(pieces.ids, pieces.texts, strict=True)}
    spelled |= {pieces.first_byte + i: bytes([i]) for i in range(256)}

    flat = np.frombuffer(b"".join(spelled.values()), np.uint8)
    # Ids that stand for no text keep a negative size, which is an error when they are looked up.
    sizes, starts = np.full(max(spelled) + 1, -2, np.int32), np.zeros(max(spelled) + 1, np.int32)
    sizes[list(spelled)] = lengths = [len(b) for b in spelled.values()]
    starts[list(spelled)] = np.cumsum(lengths) - lengths

    def joined(lists: pa.ListArray) -> pa.Array:
        """The texts of some lists, without the space that each begins with."""
        ids, counts = lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        rows = np.r_[0, np.cumsum(counts)]
        size, start = sizes[ids], starts[ids]
        first = rows[:-1][counts > 0]
        size[first] -= 1
        start[first] += 1
        ends = np.r_[0, np.cumsum(size, dtype=np.int64)]
        text = flat[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
        out = pa.StringArray.from_buffers(len(lists), pa.py_buffer(ends[rows].astype(np.int32)), pa.py_buffer(text))
        out.validate(full=True)
        return pc.if_else(lists.is_valid(), out, None)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays([joined(lists[i:i + DECODED_ROWS]) for i in range(0, max(1, len(lists)), DECODED_ROWS)])

    return decode(F.col(tokens) if isinstance(tokens, str) else tokens)
