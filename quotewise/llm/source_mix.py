"""Mixing sources to target weights by dealing fixed-length blocks of words to output shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
WORD_WITH_SPACE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
LANES = 1024
CHUNK = 1024


def permute(df: DataFrame, index: str, size: str, *seed: str) -> DataFrame:
    """Put each number in column ``index`` (0 to ``size`` - 1) in the place that a pseudorandom permutation gives it.

    The numbers fill a grid row by row. Every column is turned by an amount
    hashed from its number, then every row likewise, twice over; each turn moves
    cells within their line, so no two numbers ever meet. The steps are columns
    of their own, as one nested expression would repeat its parts many times.
    """
    def turn(line: str, step: int) -> Column:
        return F.pmod(F.xxhash64(line, F.lit(step), *seed), F.lit(2**40))

    df = df.withColumn("_width", F.greatest(F.ceil(F.sqrt(F.col(size).cast("double"))), F.lit(1)))
    grid = {"_row": F.floor(F.col(index) / F.col("_width")), "_column": F.pmod(index, "_width")}
    for step in range(2):
        height = F.floor((F.col(size) - F.col("_column") + F.col("_width") - 1) / F.col("_width"))
        df = df.withColumns(grid).withColumn("_height", height)
        df = df.withColumn(index, F.pmod(F.col("_row") + turn("_column", 2 * step), F.col("_height")) * F.col("_width") + F.col("_column"))
        df = df.withColumns(grid).withColumn("_length", F.least("_width", F.col(size) - F.col("_row") * F.col("_width")))
        df = df.withColumn(index, F.col("_row") * F.col("_width") + F.pmod(F.col("_column") + turn("_row", 2 * step + 1), F.col("_length")))
    return df.drop("_width", "_row", "_column", "_height", "_length")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source (``source``, ``source_size``): adds ``target``.

    Sources in order of their names, null last, have the given weights in turn
    and share ``share`` times all words. No target exceeds ``most`` times its
    source; what is cut off goes to the others by weight. In order of size for
    its weight, a source is cut if it is too small for its share of what the
    smaller ones leave. The table has one row for each source, however large the corpus.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", F.col("source").isNull(), "source")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    whole = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("most", most * F.col("source_size"))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("rest", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.sum("weight").over(onward))
        .withColumn("level", F.first(F.when(F.col("level") < F.col("room"), F.col("level")), ignorenulls=True).over(whole))
        .select("source", "source_size",
                F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.col("most"))).alias("target"))
    )


def document_spans(docs: DataFrame, key: str, source: str, text: str) -> DataFrame:
    """Every document's place in the endless row of words of its source: ``begins`` and ``size``.

    Documents of a source are dealt to lanes by hash; running sums within lanes
    and over the lanes' totals give the places, so no task holds a large source.
    """
    lane = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(LANES))
    whole = F.coalesce(F.col(text), F.lit(""))
    sized = cut_lineage(
        docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), F.xxhash64(whole).alias("text_hash"),
                    F.regexp_count(whole, F.lit(WORD)).cast("long").alias("size"))
        .withColumn("row", F.monotonically_increasing_id()).withColumn("lane", lane))
    lanes = sized.groupBy("source", "lane").agg(F.sum("size").alias("lane_size"))
    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.withColumn("lane_begins", F.coalesce(F.sum("lane_size").over(before), F.lit(0)))
    within = Window.partitionBy("source", "lane").orderBy("doc_id", "text_hash", "row")
    placed = sized.withColumn("ends", F.sum("size").over(within))
    lanes = lanes.select(F.col("source").alias("s"), F.col("lane").alias("l"), "lane_begins")
    return placed.join(lanes, F.col("source").eqNullSafe(F.col("s")) & (F.col("lane") == F.col("l"))).select(
        "row", "doc_id", "source", "size", (F.col("lane_begins") + F.col("ends") - F.col("size")).alias("begins"))


def deal_blocks(sizes: DataFrame, block_words: int, shard_blocks: int) -> DataFrame:
    """The blocks of every output shard: ``shard``, ``slot``, ``source``, ``pass`` and ``block``.

    Every source puts as many cards as its target asks for into one deck, which
    a pseudorandom permutation deals to the shards. A shard's counts of sources
    are thus a multinomial draw given that each source meets its total. A
    source's n-th card is its n-th block in a permutation of its own; a second
    pass over the source has another permutation.
    """
    running = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    decks = (
        source_targets(sizes).where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("cards", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
        .withColumn("first_card", F.sum("cards").over(running) - F.col("cards"))
        .withColumn("deck", F.sum("cards").over(everything))
        .where("cards > 0")
    )
    chunks = decks.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("cards") - 1) / CHUNK))))
    cards = (
        chunks.repartition("source", "chunk")
        .withColumn("card", F.explode(F.sequence(F.col("chunk") * CHUNK, F.least((F.col("chunk") + 1) * CHUNK, F.col("cards")) - 1)))
        .withColumn("place", F.col("first_card") + F.col("card"))
        .withColumn("pass", F.floor(F.col("card") / F.col("blocks")))
        .withColumn("block", F.pmod("card", "blocks"))
    )
    cards = permute(permute(cards, "place", "deck"), "block", "blocks", "source", "pass")
    return cards.select(F.floor(F.col("place") / shard_blocks).alias("shard"),
                        F.pmod("place", F.lit(shard_blocks)).alias("slot"), "source", "pass", "block")


def mix_sources(docs: DataFrame, block_words: int = 256, shard_blocks: int = 4096, key: str = "doc_id",
                source: str = "source", text: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix whole documents so that sources reach their target weights.

    The words of each source are packed into blocks of ``block_words``; the last
    one may be shorter. Returns three tables:

    - ``documents``: ``row``, ``doc_id``, ``source``, ``size`` (words), ``begins``, ``source_size``, ``target``;
    - ``shards``: the dealt blocks (see :func:`deal_blocks`);
    - ``pieces``: the parts of documents in the shards: ``row``, ``pass`` (0, or 1 where a source is taken again),
      ``shard``, ``slot``, ``from_word``, ``n_words``.

    A block is dealt at most twice. Texts that are null or without words have
    size 0 and no pieces. Null is a source of its own. Repeated rows and null
    keys are separate documents. An empty table gives three empty ones.
    """
    placed = cut_lineage(document_spans(docs, key, source, text))
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    shards = deal_blocks(sizes, block_words, shard_blocks)
    parts = (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("begins") / block_words),
                                                  F.floor((F.col("begins") + F.col("size") - 1) / block_words))))
        .withColumn("from_word", F.greatest(F.col("block") * block_words - F.col("begins"), F.lit(0)))
        .withColumn("n_words", F.least((F.col("block") + 1) * block_words - F.col("begins"), F.col("size")) - F.col("from_word"))
        .select("row", F.coalesce("source", F.lit("")).alias("s"), F.col("source").isNull().alias("n"), "block", "from_word", "n_words")
    )
    dealt = shards.select("shard", "slot", "pass", "block", F.coalesce("source", F.lit("")).alias("s"), F.col("source").isNull().alias("n"))
    pieces = dealt.join(parts, ["s", "n", "block"]).select("row", "pass", "shard", "slot", "from_word", "n_words")
    targets = source_targets(sizes).withColumnRenamed("source", "s")
    documents = placed.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    return documents, shards, pieces


def words_taken(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How many words of each document a mix takes: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``."""
    documents, _, pieces = mix_sources(docs, key=key, source=source, text=text)
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix as documents: each one's taken words, with the white space before them, once for each pass.

    A document taken twice gives two rows with its key, and one of which no
    block is taken gives none. Keys must be distinct and not null.
    """
    documents, _, pieces = mix_sources(docs, key=key, source=source, text=text)
    parts = pieces.join(documents.select("row", "doc_id", "size"), "row").groupBy("doc_id", "size", "pass").agg(
        F.array_sort(F.collect_list(F.struct("from_word", "n_words"))).alias("parts"), F.sum("n_words").alias("taken"))
    spans = parts.select(F.col("doc_id").alias("_key"), (F.col("taken") == F.col("size")).alias("_whole"), "parts")
    words = F.regexp_extract_all(text, F.lit(WORD_WITH_SPACE), F.lit(0))
    cut = F.element_at(F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform(
        "parts", lambda p: F.slice(w, (p["from_word"] + 1).cast("int"), p["n_words"].cast("int")))), "")), 1)
    mixed = docs.join(spans, F.col(key) == F.col("_key"))
    return mixed.withColumn(text, F.when(F.col("_whole"), F.col(text)).otherwise(cut)).drop("_key", "_whole", "parts")
