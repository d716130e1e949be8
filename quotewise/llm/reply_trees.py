"""Chat formatting: the best branches of reply trees as training conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.session import cut_lineage

TURN_END = "</turn>\n"


def escaped(text: Column) -> Column:
    """Text without angle brackets, so that no part of it can look like a mark of the template."""
    for plain, code in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in ((">", "\\g"), ("<", "\\l"), ("\\", "\\b")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def ancestor_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables that lead from every message to its 1st, 2nd, 4th, 8th ... ancestor, with the score up to there.

    Each table is the last one joined to itself, so even a chain of a million
    replies needs twenty joins. A message with an ancestor further up than its tree has messages
    hangs on a circle of replies; these messages are returned beside the tables.
    """
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    step = cut_lineage(nodes.where("parent is not null").join(
        nodes.select("tree", F.col("node").alias("parent")), ["tree", "parent"])
        .select("tree", "node", F.col("parent").alias("up"), "score"))
    tables = []
    while 2**len(tables) <= largest and not step.isEmpty():
        tables.append(step)
        on = step.select("tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        step = cut_lineage(step.join(on, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score")))
    return tables, step.select("tree", "node")


def best_paths(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on each tree's ``branches`` best paths from root to leaf: ``tree``, ``branch``, ``node``, ``back``.

    A path's score is the sum of its messages' scores; of equal paths the one
    with the smallest leaf wins. ``back`` counts the steps from the leaf.
    """
    tables, circular = ancestor_tables(nodes)
    nodes = nodes.join(circular, ["tree", "node"], "left_anti")
    parents = nodes.select("tree", F.col("parent").alias("node")).where("node is not null")
    leaves = nodes.select("tree", "node").join(parents, ["tree", "node"], "left_anti")
    scored = leaves.select("tree", "node", F.col("node").alias("at"), F.lit(0.0).alias("total"))
    for table in reversed(tables):
        hop = table.select("tree", F.col("node").alias("at"), "up", "score")
        scored = scored.join(hop, ["tree", "at"], "left").select(
            "tree", "node", F.coalesce("up", "at").alias("at"), (F.col("total") + F.coalesce("score", F.lit(0.0))).alias("total"))
    roots = nodes.select("tree", F.col("node").alias("at"), F.col("score").alias("root_score"))
    ranked = scored.join(roots, ["tree", "at"]).withColumn("total", F.col("total") + F.col("root_score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "node"))
    paths = cut_lineage(ranked.withColumn("branch", rank).where(F.col("branch") <= branches).select(
        "tree", "branch", "node", F.lit(0).cast("long").alias("back")))
    for k, table in reversed(list(enumerate(tables))):
        both = F.array(F.struct("node", "back"), F.struct(F.col("up").alias("node"), (F.col("back") + 2**k).alias("back")))
        paths = (paths.join(table.drop("score"), ["tree", "node"], "left")
                 .select("tree", "branch", F.inline(both)).where("node is not null"))
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """Write the best paths of reply trees as one text each.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null
    for a root), ``role``, ``text`` and ``score``. A turn is written
    ``<role>text</turn>`` and a line break, with backslashes and angle brackets
    of role and text escaped. Returns ``tree``, ``branch`` (1 is the best), ``formatted`` and
    ``loss_spans``: start and length, in characters, of the texts of the role
    ``learn_from``.

    Null roles and texts count as empty and null scores as zero. A null ``tree`` is a key like any other. A message
    whose parent does not exist starts a tree of its own within the tree's key.
    Messages that answer each other in a circle have no root; they and the replies to them are left out.
    A conversation is one row of the result and must fit in memory.
    """
    # A struct is never null itself, so joins also match the null key within.
    clean = cut_lineage(messages.select(
        F.struct(F.col("tree").alias("key")).alias("tree"), "node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    paths = best_paths(clean.select("tree", "node", "parent", "score"), branches)
    turns = (
        paths.join(clean.select("tree", "node", "role", "text"), ["tree", "node"])
        .withColumn("head", F.concat(F.lit("<"), escaped(F.col("role")), F.lit(">")))
        .withColumn("body", escaped(F.col("text")))
        .withColumn("size", F.length("head") + F.length("body") + len(TURN_END))
    )
    ends = F.sum("size").over(Window.partitionBy("tree", "branch").orderBy(F.desc("back")))
    span = F.struct((ends - F.length("body") - len(TURN_END)).alias("start"), F.length("body").alias("length"))
    placed = turns.withColumn("span", F.when(F.col("role") == learn_from, span)).withColumn("place", -F.col("back"))
    written = F.concat("head", "body", F.lit(TURN_END))
    return placed.groupBy("tree", "branch").agg(
        F.array_sort(F.collect_list(F.struct("place", written.alias("turn"), "span"))).alias("turns")).select(
        F.col("tree.key").alias("tree"), "branch", F.array_join(F.col("turns.turn"), "").alias("formatted"),
        F.filter(F.col("turns.span"), lambda s: s.isNotNull()).alias("loss_spans"))


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(F.col(formatted) if isinstance(formatted, str) else formatted, TURN_END), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring_index(F.substring(part, 2, 2**31 - 1), ">", 1)).alias("role"),
        unescaped(F.substring_index(part, ">", -1)).alias("text")))


def turns_as_trees(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees in which each turn answers the one before.

    Turns with equal numbers are ordered by role and text; null numbers come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select("conv_id", "turn", "role", "text").withColumn("node", F.row_number().over(order).cast("long"))
            .select(F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations, read the result back and summarise it for a comparison with the input.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line break,
    text, line break of each turn), ``loss_chars`` and ``loss_sha256`` (of the texts
    to learn from, joined) and ``formatted_chars``.
    """
    read = format_conversations(turns_as_trees(turns)).select(
        F.col("tree").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescaped(
            F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"]))), "").alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
