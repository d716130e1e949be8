"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Frequent phrases are found as Toivonen does, with hashes first. A sample of the
documents, read with a lowered threshold, proposes phrases. One pass over all documents
then counts the hashes of the proposed phrases and of their negative border: every phrase that
was not proposed although both phrases one word shorter were. Most of the border is
rare, and a hash takes far less room in a shuffle than the words. A last pass counts, word
for word, the phrases whose hash is frequent, and longer ones around phrases that the sample missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.hot_keys import look_up
from quotewise.llm.words import WordIds, text_slices
from quotewise.session import cut_lineage

#: Lower-cases A-Z and maps every character that ends a piece to a full stop, and tabs to spaces.
PREPARED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
SLICE_CHARS = 500_000
HASHED = "hash long, count int"
COUNTED = "lang string, phrase string, count long"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PhraseFilter:
    """A Bloom filter of phrase hashes: it has every phrase put in, and by chance a few others.

    Others only mean that more phrases are counted than needed. The filter grows
    with the phrases up to 32 MB; beyond that it lets more and more others through.
    """

    BITS_PER_PHRASE = 16
    MAX_BITS = 2**28
    SHIFTS = (0, 17, 34)

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseFilter:
        """Build the filter from the column ``hash``; only its bits come to the driver."""
        wanted = max(2**22, min(cls.MAX_BITS, cls.BITS_PER_PHRASE * phrases.count()))
        bits = 1 << (wanted - 1).bit_length()
        places = F.array(*[F.shiftrightunsigned("hash", s).bitwiseAND(F.lit(bits - 1)) for s in cls.SHIFTS])
        filled = (phrases.select(F.explode(places).alias("place"))
                  .groupBy(F.shiftright("place", 6).alias("word"))
                  .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow())
        words = np.zeros(bits // 64, np.int64)
        words[filled["word"].to_numpy()] = filled["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for shift in self.SHIFTS:
            place = (hashes >> np.uint64(shift)) & np.uint64(len(self.words) * 64 - 1)
            found &= (self.words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
        return found


def word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, xxhash.xxh32_intdigest(lang))


def longer_hash(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases followed by one more word."""
    return (phrase * MULTIPLIER) ^ (phrase >> np.uint64(29)) ^ word


class Tokens:
    """The words of some texts of a language in order, with a full stop after each piece."""

    def __init__(self, lang: str, texts: list[str]):
        self.lang = lang
        self.all = ".".join(texts).encode("utf-8", "replace").translate(PREPARED).replace(b".", b" . ").split()
        self.ids, self.words = WordIds().number(self.all)
        self.hashes = np.fromiter((word_hash(lang, w) for w in self.words), np.uint64, len(self.words))
        self.is_word = np.array([w != b"." for w in self.words], bool)

    def phrases(self, starts: np.ndarray, n: int) -> list[str]:
        return [b" ".join(self.all[i:i + n]).decode() for i in starts.tolist()]

    def rows(self, phrases: list[str], count: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"lang": pa.repeat(self.lang, len(phrases)), "phrase": pa.array(phrases, pa.string()),
                                           "count": pa.array(count, pa.int64())})


def proposed_and_border(tokens: Tokens, proposed: PhraseFilter, lengths: range) -> Iterator[pa.RecordBatch]:
    """Count the hashes of phrases whose parts, one word shorter, are both proposed."""
    words = tokens.hashes[tokens.ids]
    hashes, known = words, (proposed.has(tokens.hashes) & tokens.is_word)[tokens.ids]
    found = [words[tokens.is_word[tokens.ids]]] if 1 in lengths else []
    for n in range(2, lengths.stop):
        hashes, counted = longer_hash(hashes[:-1], words[n - 1:]), known[:-1] & known[1:]
        if n in lengths:
            found.append(hashes[counted])
        if n + 1 < lengths.stop:
            known = counted
            known[counted] = proposed.has(hashes[counted])
    for of_length in found:
        distinct, count = np.unique(of_length, return_counts=True)
        yield pa.RecordBatch.from_pydict({"hash": distinct.view(np.int64), "count": count.astype(np.int32)})


def worth_counting(tokens: Tokens, proposed: PhraseFilter, frequent: PhraseFilter, max_words: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases that may be frequent, and all words as the empty phrase.

    Both parts of such a phrase, one word shorter, may be frequent. Where :func:`proposed_and_border`
    has counted the phrase, its hash is frequent too.
    """
    ids, words = tokens.ids, len(tokens.words)
    count = np.bincount(ids, minlength=words)
    likely = frequent.has(tokens.hashes) & tokens.is_word
    kept = np.flatnonzero(likely)
    yield tokens.rows(["", *(tokens.words[i].decode() for i in kept)], np.concatenate([[count[tokens.is_word].sum()], count[kept]]))
    # For the phrase of the present length that starts at each token: its number, its hash, whether it is proposed and whether it may be frequent.
    phrase, hashes, known, possible = ids, tokens.hashes[ids], (proposed.has(tokens.hashes) & tokens.is_word)[ids], likely[ids]
    for n in range(2, max_words + 1):
        hashes = longer_hash(hashes[:-1], tokens.hashes[ids[n - 1:]])
        counted, possible = known[:-1] & known[1:], possible[:-1] & possible[1:]
        possible[possible] = ~counted[possible] | frequent.has(hashes[possible])
        at = np.flatnonzero(possible)
        _, first, inverse, count = np.unique(phrase[at] * words + ids[at + n - 1], return_index=True, return_inverse=True, return_counts=True)
        yield tokens.rows(tokens.phrases(at[first], n), count)
        # What is not possible has no longer phrase to count, so its number and whether it is proposed no longer matter.
        phrase, known = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        phrase[at], known[at] = inverse, (counted[at] & proposed.has(hashes[at]))


def count_phrases(docs: DataFrame, filters: list[PhraseFilter], counts: Callable[..., Iterator[pa.RecordBatch]], last: range | int, schema: str) -> DataFrame:
    """Sum what ``counts`` yields for all documents. The last column of ``schema`` is the count, the others are its key."""
    shared = docs.sparkSession.sparkContext.broadcast([f.words for f in filters])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = [PhraseFilter(words) for words in shared.value]
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
                for start, end in text_slices(texts, SLICE_CHARS):
                    tokens = Tokens(lang, texts[start:end])
                    if len(tokens.ids):
                        yield from counts(tokens, *tests, last)

    found = docs.mapInArrow(count, schema)
    return found.groupBy(*found.columns[:-1]).agg(F.sum("count").alias("count"))


def frequent_phrases(documents: DataFrame, min_count: int = 100, max_words: int = 5, sample_parts: int = 8) -> DataFrame:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times in a language.

    Returns ``lang``, ``n_words``, ``phrase`` and its exact ``count``; the empty phrase,
    with ``n_words`` 0, counts all words of the language. One in ``sample_parts`` documents
    is in the sample, whose choice changes the running time but never the result.
    """
    docs = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # Rows are drawn one by one, as a sample by text would hold all copies of a text or none.
    sample = docs.where(F.rand(seed=1) < 1 / sample_parts)
    # A phrase just frequent enough is expected min_count / sample_parts times. Three quarters of that miss few, which
    # the last pass finds at little cost; a lower threshold would send many more rare phrases through the full pass.
    lowered = max(2, 3 * min_count // (4 * sample_parts))
    proposals, proposed = [], PhraseFilter(np.zeros(1024, np.uint64))
    for n in range(1, max_words):
        counted = count_phrases(sample, [proposed], proposed_and_border, range(n, n + 1), HASHED)
        proposals.append(cut_lineage(counted.where(F.col("count") >= lowered).select("hash")))
        proposed = PhraseFilter.of(reduce_union(proposals))
    hashed = count_phrases(docs, [proposed], proposed_and_border, range(1, max_words + 1), HASHED)
    frequent = PhraseFilter.of(cut_lineage(hashed.where(F.col("count") >= min_count).select("hash")))
    found = count_phrases(docs, [proposed, frequent], worth_counting, max_words, COUNTED)
    n_words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))).alias("n_words")
    return cut_lineage(found.where((F.col("count") >= min_count) | (F.col("phrase") == "")).select("lang", n_words, "phrase", "count"))


def reduce_union(frames: list[DataFrame]) -> DataFrame:
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Score every phrase of two words or more at its weakest cut.

    ``phrases`` is the result of :func:`frequent_phrases`. For a cut into a first
    part and a rest, the score is 1,000 times the phrase's count over the count
    expected if the parts were independent, rounded down. Returns ``lang``,
    ``phrase``, ``n_words``, ``a``, ``l``, ``r``, ``n`` (counts of phrase, first part, rest
    and all words) and ``score``.
    """
    words = F.split("phrase", " ")
    cuts = phrases.where("n_words > 1").select(
        "lang", "phrase", "n_words", F.col("count").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "n_words", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.col("n_words")), " ").alias("rest"))
    parts = phrases.where("n_words > 0")
    # A part starts or ends at most a few phrases for each time it occurs, so its count bounds its rows here.
    firsts = parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    rests = parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    joined = look_up(look_up(cuts, firsts, ["lang", "first"], "l"), rests, ["lang", "rest"], "r")
    totals = phrases.where("n_words = 0").select("lang", F.col("count").alias("n"))
    exact = "cast(cast(1000 as decimal(38,0)) * a * n as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"
    scored = joined.join(totals, "lang").withColumn("score", F.expr(exact))
    weakest = F.min(F.struct("score", "k", "l", "r", "n")).alias("cut")
    return scored.groupBy("lang", "phrase", "n_words", "a").agg(weakest).select(
        "lang", "phrase", "n_words", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def without_fragments(scored: DataFrame) -> DataFrame:
    """Drop phrases that never occur outside one longer phrase.

    If a phrase is as frequent as a longer one around it, every phrase between
    them is as well, so phrases one word longer decide.
    """
    words, n = F.split("phrase", " "), F.col("n_words")
    inner = F.array(F.slice(words, F.lit(1), n - 1), F.slice(words, F.lit(2), n - 1))
    inside = scored.where("n_words > 2").select("lang", "a", F.explode(inner).alias("inner")).select(
        "lang", "a", F.array_join("inner", " ").alias("phrase")).distinct()
    return scored.join(inside, ["lang", "a", "phrase"], "left_anti")


def top_collocations(documents: DataFrame, first: int = 2_000, min_count: int = 100, max_words: int = 5) -> DataFrame:
    """The ``first`` collocations of each language by score, then count, then phrase in byte order.

    Reads ``lang`` and ``text``. Texts are lower-cased (A-Z) and cut into pieces at
    ``. , ; : ! ?`` and line breaks; words are runs without spaces and tabs, and phrases stay
    within a piece. A null language counts as ``und`` and a null text as empty.
    Phrases that occur less than ``min_count`` times, or never outside one longer phrase, are left
    out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    scored = cut_lineage(score_phrases(frequent_phrases(documents, min_count, max_words)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A first cut in many groups leaves each language's last ranking a bounded number of rows.
    part = F.pmod(F.hash("phrase"), F.lit(64)).alias("part")
    leading = (without_fragments(scored).select("*", part)
               .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= first))
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= first).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
