"""SimHash near-duplicates: fingerprints of word shingles, linked through binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.components import connected_components
from quotewise.session import cut_lineage

HASH_SEED = 42
BITS = 64
BLOCKS = 6
FRONTIER = 1_000_000


def fingerprint(text: str, words_per_shingle: int) -> int:
    """A bit is set if more than half of the text's shingle hashes have it; no words give zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    n = words_per_shingle
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False)) if len(words) > n else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, words_per_shingle: int = 4, text: str = "text",
                     into: str = "fingerprint") -> DataFrame:
    """Add the 64-bit SimHash of each whole text: A-Z in lower case, words cut at ASCII white space.

    Shingles are hashed with XXH64, repeats included. A text of fewer words is
    one shingle; a null text or one without words has fingerprint zero.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype=np.int64)

    return docs.withColumn(into, simhash(F.coalesce(F.col(text), F.lit(""))))


def bit_blocks(blocks: int = BLOCKS) -> list[int]:
    """Masks that share the 64 bits out among ``blocks`` runs of nearly equal length."""
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class Forest:
    """Union-find over row numbers, fed with whole arrays of links."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(self.root, a, b)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def join_trie(prints: np.ndarray, start: np.ndarray, end: np.ndarray, distance: int) -> np.ndarray:
    """Link fingerprints of a group that differ in ``distance`` bits or fewer; the root row of each.

    The groups are the runs from ``start`` to ``end``, each sorted and distinct.

    A node of the binary trie is a run of rows with equal leading bits. Pairs of
    nodes go down together, a bit at a time, and count the bits in which they
    differ; a pair over the limit is dropped with everything below it. So is a
    pair whose rows are all linked already, which keeps dense groups cheap.
    """
    forest = Forest(len(prints))
    stack = [(0, start, end, start, end, np.zeros(len(start), np.int64))]
    while stack:
        depth, a0, a1, b0, b1, apart = stack.pop()
        root = forest.root
        changes = np.r_[0, np.cumsum(root[1:] != root[:-1])]
        joined = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (root[a0] == root[b0])
        a0, a1, b0, b1, apart = (x[~joined] for x in (a0, a1, b0, b1, apart))
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = np.bitwise_count(prints[x] ^ prints[y]) <= distance
        forest.link(x[near], y[near])
        a0, a1, b0, b1, apart = (x[~single] for x in (a0, a1, b0, b1, apart))
        if not len(a0) or depth == BITS:
            continue
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
        ones = np.r_[0, np.cumsum((prints & bit) != 0)]
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = (a0 == b0) & (a1 == b1)
        pairs = [(a0, a, b0, b, apart), (a, a1, b, b1, apart), (a0, a, b, b1, apart + 1),
                 tuple(v[~same] for v in (a, a1, b0, b, apart + 1))]
        a0, a1, b0, b1, apart = (np.concatenate(v) for v in zip(*pairs, strict=True))
        keep = (a1 > a0) & (b1 > b0) & (apart <= distance)
        down = [v[keep] for v in (a0, a1, b0, b1, apart)]
        stack += [(depth + 1, *(v[i:i + FRONTIER] for v in down)) for i in range(0, len(down[0]), FRONTIER)]
    return forest.root


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has ``fingerprint`` (distinct) and ``node``, a distinct number.
    The bits form six blocks; two fingerprints that differ in four bits agree
    in at least two of them. So every fingerprint goes to one group for each
    choice of blocks that must agree, and each group is joined as a trie. A group
    returns at most one link for each row: enough to connect it, not all pairs.
    """
    masks = bit_blocks(max(BLOCKS, distance + 2))
    agreed = [sum(chosen) for chosen in combinations(masks, len(masks) - distance)]
    signed = [mask - 2**64 if mask >= 2**63 else mask for mask in agreed]
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("agreed"))
                     for i, mask in enumerate(signed)])

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(batches)
        if not rows:
            return
        choice, agreed, node, value = (np.concatenate([r[c].to_numpy(np.int64) for r in rows])
                                       for c in ("choice", "agreed", "node", "fingerprint"))
        value = value.view(np.uint64)
        order = np.lexsort((value, agreed, choice))
        choice, agreed, node, value = choice[order], agreed[order], node[order], value[order]
        start = np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | (agreed[1:] != agreed[:-1])])
        end = np.r_[start[1:], len(value)]
        shared = end - start > 1
        root = join_trie(value, start[shared], end[shared], distance)
        linked = root != np.arange(len(root))
        yield pd.DataFrame({"a": node[linked], "b": node[root[linked]]})

    spread = prints.select("fingerprint", "node", F.explode(keys).alias("k")).select("fingerprint", "node", "k.*")
    return spread.repartition("choice", "agreed").mapInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 4, distance: int = 4,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked by steps of ``distance`` bits or fewer.

    Returns the key, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key of the group: one row for each input row.
    Equal fingerprints count as one until the end, so copies cost little. Texts
    without words all have fingerprint zero and form a group. A row with a null
    key gets the component of its fingerprint, null if no other row has it.
    """
    prints = cut_lineage(with_fingerprint(docs.select(F.col(key), F.col(text).alias("text")), words_per_shingle)
                         .select(key, "fingerprint"))
    distinct = prints.where(F.col(key).isNotNull()).groupBy("fingerprint").agg(F.min(key).alias("node"))
    components = connected_components(fingerprint_links(distinct, distance))
    groups = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, distance: int = 4,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the row with the smallest key of every near-duplicate group, and rows with a null key."""
    spare = near_duplicate_groups(docs, words_per_shingle, distance, key, text).where(F.col(key) != F.col("component_id"))
    return docs.join(spare.select(key), key, "left_anti")
