"""Embedding near-duplicates through a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.components import connected_components
from quotewise.llm.fingerprints import Forest
from quotewise.session import cut_lineage

TILE = 512
# Directions tried for every split, and where along each of them the cut may lie.
DIRECTIONS = 4
CUTS = np.linspace(0.3, 0.7, 9)
# Fewest sampled rows that can still place a split.
LEAST_ROWS = 8


class ProjectionTree:
    """Recursive splits across random projections, fitted on a sample of unit vectors.

    Vectors within ``spill`` of a split go to both sides, so close pairs stay
    together. Of several directions and cuts near the middle a split takes the one
    that sends the fewest rows to both sides; a node where that is still most
    of them, as in a cluster of near copies, stays whole.
    """

    def __init__(self, sample: np.ndarray, leaf_rows: int, spill: float, rng: np.random.Generator) -> None:
        self.spill = spill
        self.splits: list[tuple[np.ndarray, float, int, int] | None] = []
        waiting = [(sample, -1, 0)]
        while waiting:
            rows, parent, side = waiting.pop()
            number = len(self.splits)
            if parent >= 0:
                direction, cut, *children = self.splits[parent]
                children[side] = number
                self.splits[parent] = (direction, cut, *children)
            direction, cut, shared = self.best_split(rows, rng) if len(rows) > leaf_rows else (None, 0.0, 1.0)
            if shared > 0.5:
                self.splits.append(None)
                continue
            self.splits.append((direction, cut, -1, -1))
            left = rows @ direction <= cut
            waiting += [(rows[left], number, 0), (rows[~left], number, 1)]

    def best_split(self, rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, float, float]:
        """A direction, a cut along it and the share of rows that it sends to both sides."""
        directions = rng.standard_normal((DIRECTIONS, rows.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        at = (CUTS * (len(rows) - 1)).astype(int)
        found = []
        for direction in directions:
            along = np.sort(rows @ direction)
            cuts = (along[at] + along[np.minimum(at + 1, len(rows) - 1)]) / 2
            both = np.searchsorted(along, cuts + self.spill, "right") - np.searchsorted(along, cuts - self.spill, "right")
            best = int(both.argmin())
            found.append((direction, float(cuts[best]), both[best] / len(rows)))
        return min(found, key=lambda split: split[2])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the leaves they fall in; a row may have several."""
        rows, found, waiting = [], [], [(0, np.arange(len(vectors)))]
        while waiting:
            node, at = waiting.pop()
            if not len(at):
                continue
            if self.splits[node] is None:
                rows.append(at)
                found.append(np.full(len(at), node))
                continue
            direction, cut, left, right = self.splits[node]
            along = vectors[at] @ direction - cut
            waiting += [(left, at[along <= self.spill]), (right, at[along > -self.spill])]
        return (np.concatenate(rows), np.concatenate(found)) if rows else (np.zeros(0, int), np.zeros(0, int))


def unit_vectors(lists: pd.Series, width: int) -> np.ndarray:
    vectors = np.zeros((len(lists), width))
    for i, values in enumerate(lists):
        if len(values) == width:
            vectors[i] = values
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def close_pairs(vectors: np.ndarray, least: float, cut: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows i < j with a cosine of ``least`` or more, found in tiles of bounded size.

    With ``cut``, only pairs of a row before it and one from it on.
    """
    end = len(vectors) if cut is None else cut
    for a in range(0, end, TILE):
        for b in range(a if cut is None else cut, len(vectors), TILE):
            cosines = vectors[a:min(a + TILE, end)] @ vectors[b:b + TILE].T
            i, j = np.nonzero(cosines >= least - 1e-9)
            unsure = cosines[i, j] < least + 1e-9
            i, j = i + a, j + b
            close = i < j
            close[unsure] &= np.einsum("nd,nd->n", vectors[i[unsure]], vectors[j[unsure]]) >= least
            yield i[close], j[close]


def leaf_marks(leaves: pd.Series, before: int) -> np.ndarray:
    """One row of bits for each list, with a bit for every leaf number below ``before``."""
    sizes = leaves.map(len).to_numpy()
    row, leaf = np.repeat(np.arange(len(leaves)), sizes), np.concatenate(leaves.to_numpy())
    row, leaf = row[leaf < before], leaf[leaf < before]
    known, column = np.unique(leaf, return_inverse=True)
    marks = np.zeros((len(leaves), len(known)), bool)
    marks[row, column] = True
    return np.packbits(marks, axis=1)


def leaf_blocks(placed: DataFrame, block_rows: int) -> DataFrame:
    """Rows dealt out so that all pairs of one label and leaf meet, in groups of about twice ``block_rows`` at most.

    ``placed`` has ``label``, ``node`` and the array ``leaves``. A larger group
    is cut into blocks, and every pair of blocks (``one`` <= ``two``) is a group of its own.
    """
    spread = placed.withColumn("leaf", F.explode("leaves"))
    large = (placed.select("label", F.explode("leaves").alias("leaf")).groupBy("label", "leaf").count()
             .where(F.col("count") > block_rows)
             .select("label", "leaf", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    cut = spread.join(F.broadcast(large), ["label", "leaf"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return (cut.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
            .drop("blocks", "other"))


def near_duplicate_vectors(rows: DataFrame, least: float = 0.98, trees: int = 6, leaf_rows: int = 1000, spill: float = 0.03,
                           sample_rows: int = 50_000, block_rows: int = 1024, seed: int = 0, key: str = "vec_id",
                           vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more.

    The trees are fitted on at most ``sample_rows`` vectors, with leaves for about
    ``leaf_rows`` vectors of the whole table; every vector is
    sent to its leaves in every tree and compared there with those of its label.
    Where more than ``block_rows`` of one label meet in a leaf, they are compared block by block.
    A pair that meets in several leaves counts in the first one only, so links are
    counted without listing pairs. Equal vectors count as one until the end.

    Returns the key, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest key reachable) and ``kept`` (the key is that one). Vectors that are null, empty
    or zero, hold null or non-finite values, or have no label link with nothing. Vectors of
    different lengths are never linked; each length has its own trees, or a single leaf if the sample has none of it.
    Rows need distinct keys.
    """
    number = "float" if rows.select(vector).dtypes[0][1] == "array<float>" else "double"
    values = F.transform(vector, lambda x: x.cast(number))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    table = rows.select(F.col(key).alias("id"), F.col(label).alias("label"),
                        F.when(sound & F.col(label).isNotNull(), values).alias("v"))
    groups = cut_lineage(table.where("v is not null").groupBy("label", "v").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")))
    sample = groups.select("v").orderBy(F.xxhash64("node"), "node").limit(sample_rows).toPandas()["v"]
    rng = np.random.default_rng(seed)
    in_sample = max(LEAST_ROWS, leaf_rows * len(sample) // max(groups.count(), 1))
    forests, after = {}, 0
    for width, lists in sample.groupby(sample.map(len)):
        fitted = unit_vectors(lists, width)
        forests[width] = []
        for _ in range(trees):
            tree = ProjectionTree(fitted, in_sample, spill, rng)
            forests[width].append((after, tree))
            after += len(tree.splits)

    @F.pandas_udf("array<int>")
    def leaves(lists: pd.Series) -> pd.Series:
        widths = lists.map(len).to_numpy()
        row, leaf = [np.zeros(0, int)], [np.zeros(0, int)]
        for width in np.unique(widths).tolist():
            known = np.flatnonzero(widths == width)
            if width not in forests:
                row.append(known)
                leaf.append(np.full(len(known), -width))
                continue
            vectors = unit_vectors(lists.iloc[known], width)
            for start, tree in forests[width]:
                at, found = tree.leaves(vectors)
                row.append(known[at])
                leaf.append(found + start)
        row, leaf = np.concatenate(row), np.concatenate(leaf)
        ends = np.cumsum(np.bincount(row, minlength=len(lists)))[:-1]
        return pd.Series(np.split(leaf[np.argsort(row, kind="stable")], ends) if len(lists) else [], dtype=object)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "node"], ignore_index=True)
        one, two, leaf = (int(group[c].iloc[0]) for c in ("one", "two", "leaf"))
        vectors, earlier = unit_vectors(group["v"], len(group["v"].iloc[0])), leaf_marks(group["leaves"], leaf)
        copies, node = group["copies"].to_numpy(), group["node"].to_numpy()
        links, linked = np.zeros(len(group), np.int64), Forest(len(group))
        for i, j in close_pairs(vectors, least, None if one == two else int((group["block"] == one).sum())):
            first = ~(earlier[i] & earlier[j]).any(axis=1)
            i, j = i[first], j[first]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            linked.link(i, j)
        found = links > 0
        return pd.DataFrame({"a": node[found], "b": node[linked.root[found]], "links": links[found]})

    placed = cut_lineage(groups.withColumn("leaves", leaves("v")))
    links = cut_lineage(leaf_blocks(placed, block_rows).groupBy("label", "leaf", "one", "two").applyInPandas(
        compare, "a long, b long, links long"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(links.select("a", "b"))
    classes = groups.join(counts, "node", "left").join(components, "node", "left").select(
        F.col("label").alias("l"), F.col("v").alias("w"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    joined = table.join(classes, (F.col("label") == F.col("l")) & (F.col("v") == F.col("w")), "left")
    return joined.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))
