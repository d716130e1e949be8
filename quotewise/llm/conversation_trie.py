"""Shared beginnings of conversations, as the prefix tree that prompt caches build.

Identical conversations are collapsed into one weighted sequence first, so a
conversation that a third of all rows repeat costs one row afterwards. Sequences
that begin another one are found by an anti-join; the rest are the leaves. The
nodes of the tree are then aggregates over the weighted prefixes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.hot_keys import look_up
from quotewise.session import cut_lineage

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Ids are joined to text in ranges of this size, so that no row holds all ids of a common conversation.
IDS_PER_ROW = 10_000


def with_prefixes(conversations: DataFrame) -> DataFrame:
    """Add to each ``conv_id`` the digest of every prefix (``path``) and the words from its last turn to the end (``rest``)."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths, rests = [], []
            for turns in batch["turns"]:
                running = hashlib.sha256()
                path, words = [running.digest()], [0]
                for turn in turns if turns is not None else ():
                    role, text = turn["role"] or "", turn["text"] or ""
                    for data in (role.encode(), text.encode()):
                        running.update(b"%d:" % len(data) + data)
                    path.append(running.digest())
                    words.append(sum(1 for _ in WORD.finditer(text)))
                paths.append(path)
                rests.append(np.cumsum(words[::-1])[::-1])
            yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths, "rest": rests})

    return conversations.select("conv_id", "turns").mapInPandas(digests, "conv_id long, path array<binary>, rest array<long>")


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ascending ids of each node's identical conversations, joined by commas.

    Neighbouring ids are joined to text first; a node's texts then pass through one
    hash in order, of which only the running state is held.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    joined = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("part")).agg(ids)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for next_node, text in zip(batch["node"], batch["ids"], strict=True):
                if next_node == node:
                    running.update(b",")
                else:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = next_node, hashlib.sha256()
                running.update(text.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])

    return joined.repartition("node").sortWithinPartitions("node", "part").mapInPandas(hashed, "node binary, ends_sha256 string")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The nodes of the prefix tree of all conversations, with what sharing each prefix saves.

    ``conversations`` has one row each: an integer ``conv_id`` and ``turns``, an array of
    ``role`` and ``text``. A node is a distinct sequence of first turns; conversations that
    start with it are its members. Returns for each node ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children in its subtree, itself included), ``saved_tokens`` (for each node of
    the subtree, the words of its last turn times its members but one) and ``ends_sha256``
    (digest of the ids of the members that end there).

    Null roles, texts and arrays of turns count as empty. A null id counts as -1.
    Rows with equal ids are separate conversations. No rows give no nodes.
    """
    numbered = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(-1)).alias("conv_id"), "turns")
    members = cut_lineage(with_prefixes(numbered))
    end = F.element_at("path", -1)
    # The smallest id and the digest tell sequences apart even where ids repeat.
    sequences = cut_lineage(members.groupBy("path", "rest").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
                            .withColumn("owner", F.struct("conv_id", end.alias("end"))))
    begun = sequences.select(F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("end")).distinct()
    leaves = sequences.select(end.alias("end")).join(begun, "end", "left_anti").withColumn("is_leaf", F.lit(1))
    marked = cut_lineage(sequences.withColumn("end", end).join(leaves, "end", "left"))

    steps = F.transform("path", lambda node, d: F.struct(
        node.alias("node"), F.get("path", d - 1).alias("parent"), d.alias("depth"), F.get("rest", d).alias("rest")))
    nodes = cut_lineage(marked.select("owner", "weight", "is_leaf", F.inline(steps)).groupBy("node", "parent", "depth").agg(
        F.min("owner").alias("owner"), F.sum("weight").alias("n_convs"), F.coalesce(F.sum("is_leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.col("weight") * F.col("rest")).alias("all_words")))

    # Each node belongs to the smallest sequence through it. What a sequence owns is the end of its
    # path, so the words of a subtree's nodes, each counted once, are sums over sequences as well.
    owned = nodes.groupBy("owner").agg(F.min("depth").alias("owned_from"))
    parts = F.transform("path", lambda node, d: F.struct(node.alias("node"), F.get("rest", F.greatest(d, "owned_from")).alias("words")))
    once = marked.join(owned, "owner").select(F.inline(parts)).groupBy("node").agg(F.sum("words").alias("node_words"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ends = end_digests(members.select(end.alias("node"), "conv_id"))
    full = cut_lineage(nodes.join(once, "node", "left").join(children, "node", "left").join(ends, "node", "left").select(
        "node", "parent", "depth", F.col("owner.conv_id").alias("conv_id"), "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", (F.col("all_words") - F.coalesce("node_words", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
    parents = cut_lineage(full.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                              F.col("n_children").alias("siblings")))
    roots = full.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    below = look_up(full.where("parent is not null"), parents, ["parent"], "siblings").drop("siblings")
    return roots.unionByName(below).select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                                           "n_leaves", "saved_tokens", "ends_sha256")
