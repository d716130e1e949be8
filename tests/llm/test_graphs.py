"""Components, vector links and reply trees on small graphs made up for the tests."""

import math
import random

import numpy as np

from quotewise.llm.components import connected_components
from quotewise.llm.reply_trees import conversation_digests, format_conversations, read_turns
from quotewise.llm.vector_forest import ProjectionTree, leaf_blocks, near_duplicate_vectors

rng = random.Random(3)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (500, 501), (501, 500), (None, 3)]
    rng.shuffle(edges)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {500: 500, 501: 500}


def test_vector_links_equal_all_pairs(spark):
    gen = np.random.default_rng(1)
    base = gen.standard_normal((40, 16))
    vectors = np.concatenate([base, base + 0.03 * gen.standard_normal((40, 16)), base[:5]]).tolist()
    odd = [None, [0.0] * 16, [math.nan] * 16, [None, *[1.0] * 15], []]
    rows = [(i, v, i % 40 % 3) for i, v in enumerate(vectors)] + [(900 + i, v, 0) for i, v in enumerate(odd)] + [(950, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table, leaf_rows=20).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(len(vectors)) % 40 % 3
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    links = near.sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert len(got) == len(rows) and (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903, 904, 950))


def test_near_copies_stay_in_few_leaves():
    gen = np.random.default_rng(2)
    copies = gen.standard_normal(64) + 0.08 * gen.standard_normal((1500, 64))
    vectors = np.concatenate([copies, gen.standard_normal((3000, 64))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, _ = ProjectionTree(vectors, 50, 0.03, gen).leaves(vectors)
    assert (np.bincount(rows, minlength=len(vectors))[:1500]).mean() < 6


def test_large_leaves_are_compared_in_blocks(spark):
    gen = np.random.default_rng(4)
    vectors = (gen.standard_normal(16) + 0.1 * gen.standard_normal((300, 16))).tolist()
    placed = spark.createDataFrame([(0, i, [5]) for i in range(300)], "label int, node long, leaves array<int>")
    groups = leaf_blocks(placed, 40).groupBy("one", "two").count().collect()
    assert len(groups) == 36 and max(r["count"] for r in groups) < 140
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    got = near_duplicate_vectors(table, block_rows=40).orderBy("vec_id").collect()
    assert [r["n_links"] for r in got] == links.tolist() and 0 < links.sum() < 300 * 299


def test_vectors_of_every_length_are_linked(spark):
    gen = np.random.default_rng(5)
    rows = [(i, gen.standard_normal(12).tolist(), 0) for i in range(30)]
    for start, length in ((100, 6), (200, 9)):
        base = gen.standard_normal(length)
        rows += [(start + i, (base + 0.001 * i).tolist(), 0) for i in range(3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for sample_rows in (50_000, 1):
        got = {r["vec_id"]: r for r in near_duplicate_vectors(table, sample_rows=sample_rows).collect()}
        assert all((got[start + i]["n_links"], got[start + i]["component_id"]) == (2, start) for start in (100, 200) for i in range(3))


def test_best_branch_of_a_reply_tree(spark):
    rows = [("t", 1, None, "user", "a<b\\l>", 0.0), ("t", 2, 1, "assistant", "poor", 1.0), ("t", 3, 1, "assistant", "</turn>\n", 2.0),
            ("t", 4, 3, "user", None, 0.5), ("t", 5, 2, "user", "lost", 1.0), ("u", 1, None, None, "alone", None)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    got = {r["tree"]: r for r in format_conversations(messages).withColumn("turns", read_turns("formatted")).collect()}
    assert [tuple(t) for t in got["t"]["turns"]] == [("user", "a<b\\l>"), ("assistant", "</turn>\n"), ("user", "")]
    assert [tuple(t) for t in got["u"]["turns"]] == [("", "alone")]
    assert format_conversations(messages, branches=2).count() == 3


def test_long_conversation_reads_back(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"<{i}>\\") for i in range(150)]
    got = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert got["n_turns"] == 150 and got["loss_chars"] == sum(len(r[3]) for r in rows if r[1] % 2)


def test_conversation_without_a_key_is_kept(spark):
    rows = [(key, i, "user", f"turn {i}") for key in (None, 1) for i in range(3)]
    got = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: r["n_turns"] for r in got} == {None: 3, 1: 3}


def test_replies_in_a_circle_are_left_out(spark):
    # Made-up messages: 2 and 3 answer each other, and 4 answers 3.
    rows = [("a", 1, None), ("a", 2, 3), ("a", 3, 2), ("a", 4, 3), ("a", 5, 1), ("b", 1, 1)]
    messages = spark.createDataFrame([(*r, "user", str(r[1]), 1.0) for r in rows],
                                     "tree string, node long, parent long, role string, text string, score double")
    got = format_conversations(messages, branches=9).collect()
    assert [(r["tree"], r["formatted"]) for r in got] == [("a", "<user>1</turn>\n<user>5</turn>\n")]
