"""Removal of passages that an earlier document has too, by prefix-free parsing.

A text is cut into phrases where a rolling hash says so. Every string of
``length`` bytes belongs to one phrase, found from that string alone, and a phrase
is stored with the bytes that its last string needs, so equal strings lie in
phrases with equal triggers and the corpus is compared phrase by phrase. Only
where phrases of one trigger differ are their strings compared one by one. In
place of suffix arrays, sorted 64-bit hashes bring equal strings together: all
that is asked of the order is which fixed-length strings are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIGGER = 26
GROUP_BYTES = 4_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
NEVER = np.iinfo(np.int64).max
DIFFER = NEVER - 1


class Powers:
    """The powers of the hash's base and of its inverse, for texts up to the longest one of a group."""

    def __init__(self, sizes: pd.Series) -> None:
        longest = max(sizes, default=0) + 1
        self.up, self.down = (self.of(x, longest) for x in (BASE, INVERSE))

    @staticmethod
    def of(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        return np.cumprod(out, dtype=np.uint64)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Phrases:
    """The strings of ``length`` bytes of one text, and its phrases as runs of their starts."""

    def __init__(self, data: bytes, length: int, powers: Powers) -> None:
        self.length, self.n = length, max(len(data) - length + 1, 0)
        self.start = self.end = np.zeros(0, np.int64)
        self.trigger = np.zeros(0, np.uint64)
        if not self.n:
            return
        codes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.r_[np.zeros(1, np.uint64), np.cumsum(codes * powers.up[:len(codes)], dtype=np.uint64)]
        self.shift = powers.down
        least = scrambled((self.sums[TRIGGER:] - self.sums[:-TRIGGER]) * self.shift[:len(codes) - TRIGGER + 1])
        reach, width = 1, length - TRIGGER + 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[:-(width - reach)], least[width - reach:])
        self.start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        self.end = np.r_[self.start[1:], self.n]
        self.trigger = least[self.start]

    def whole(self) -> np.ndarray:
        """A hash of each phrase with all bytes of its strings."""
        if not self.n:
            return self.trigger
        last = self.end + self.length - 1
        return scrambled((self.sums[last] - self.sums[self.start]) * self.shift[self.start] + (self.end - self.start).astype(np.uint64))

    def strings(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the strings in the given phrases."""
        if not len(phrases):
            return phrases, np.zeros(0, np.uint64)
        sizes = self.end[phrases] - self.start[phrases]
        at = np.arange(sizes.sum()) + np.repeat(self.start[phrases] - np.cumsum(sizes) + sizes, sizes)
        return at, scrambled((self.sums[at + self.length] - self.sums[at]) * self.shift[at])


def squeeze(texts: pd.Series) -> pd.Series:
    """Compress each text; every step of the exchange reads the same stored copy."""
    return pd.Series([pa.compress(data, codec="zstd", asbytes=True) for data in texts], dtype=object)


def texts_of(rows: pd.DataFrame) -> Iterator[bytes]:
    """The texts of a group, one at a time."""
    for data, size in zip(rows["data"], rows["size"], strict=True):
        yield pa.decompress(data, decompressed_size=size, codec="zstd", asbytes=True) if size else b""


def pack(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def runs_of(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by key, and where each key begins in it."""
    order = np.argsort(key)
    key = key[order]
    return order, np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)


def bucket_cuts(key: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket of sorted keys begins, and where the last one ends."""
    bucket = (key >> np.uint64(32)).astype(np.uint64) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))


def letters(group: int, key: np.ndarray, buckets: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each bucket of sorted keys."""
    cuts = bucket_cuts(key, buckets)
    rows = [(group, i, pack(key[a:b]), *(pack(c[a:b]) for c in columns.values()))
            for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)) if b > a]
    return pd.DataFrame(rows, columns=["g", "bucket", "key", *columns])


def send_triggers(rows: pd.DataFrame, length: int, buckets: int) -> pd.DataFrame:
    """Each trigger of a group of documents once: its first document, and its phrase or 0 if it has several."""
    powers, found = Powers(rows["size"]), []
    for data in texts_of(rows):
        parsed = Phrases(data, length, powers)
        found.append((parsed.trigger, (parsed.whole() >> np.uint64(32)).astype(np.uint32) | np.uint32(1)))
    key, phrase = (np.concatenate(x) for x in zip(*found, strict=True))
    doc = np.repeat(rows["doc"].to_numpy(np.int64), [len(k) for k, _ in found])
    if not len(key):
        return letters(0, key, buckets, phrase=phrase, doc=doc, more=np.zeros(0, np.uint8))
    order, new = runs_of(key)
    phrase, doc = phrase[order], doc[order]
    low, first = np.minimum.reduceat(phrase, new), np.minimum.reduceat(doc, new)
    same = low == np.maximum.reduceat(phrase, new)
    more = np.maximum.reduceat(doc, new) > first
    return letters(int(rows["g"].iloc[0]), key[order][new], buckets, phrase=np.where(same, low, 0).astype(np.uint32),
                   doc=first, more=more.astype(np.uint8))


def answer_triggers(rows: pd.DataFrame) -> pd.DataFrame:
    """Tell every group which of its triggers other documents share: the first document, or DIFFER if phrases do."""
    parts = [[unpack(data, kind) for data in rows[c]] for c, kind in
             (("key", np.uint64), ("phrase", np.uint32), ("doc", np.int64), ("more", np.uint8))]
    sizes = [len(k) for k in parts[0]]
    key, phrase, doc, more = map(np.concatenate, parts)
    order, new = runs_of(key)
    runs = np.diff(np.r_[new, len(key)])
    phrase = phrase[order]
    shared = (runs > 1) | (np.maximum.reduceat(more[order], new) > 0)
    low = np.minimum.reduceat(phrase, new)
    alike = (low == np.maximum.reduceat(phrase, new)) & (low > 0)
    answer = np.empty(len(key), np.int64)
    first = np.minimum.reduceat(doc[order], new)
    answer[order] = np.repeat(np.where(shared, np.where(alike, first, DIFFER), NEVER), runs)
    return reply(rows, answer, sizes)


def answer_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """Tell every group the first document of each of its strings that an earlier document has."""
    keys, docs, spans = ([unpack(data, kind) for data in rows[c]] for c, kind in
                         (("key", np.uint64), ("doc", np.int64), ("span", np.int64)))
    sizes = [len(k) for k in keys]
    key, doc = np.concatenate(keys), np.concatenate(docs)
    order, new = runs_of(key)
    first = np.empty(len(key), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(doc[order], new), np.diff(np.r_[new, len(key)]))
    return reply(rows, np.where(first < doc + np.concatenate(spans), first, NEVER), sizes)


def reply(rows: pd.DataFrame, answer: np.ndarray, sizes: list[int]) -> pd.DataFrame:
    """One row for each row of questions: which of its keys have an answer, and those answers in the keys' order."""
    ends, told = np.cumsum([0, *sizes]), answer != NEVER
    out = [(g, bucket, np.packbits(told[a:b]).tobytes(), pack(answer[a:b][told[a:b]]))
           for g, bucket, a, b in zip(rows["g"], rows["bucket"], ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
    return pd.DataFrame(out, columns=["g", "bucket", "told", "answer"])


def answers_to(asked: list[np.ndarray], replies: pd.DataFrame, buckets: int) -> list[np.ndarray]:
    """The answers that a group has got to the keys of each of its texts, or a number above all documents."""
    key, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *asked]), return_inverse=True)
    cuts, found = bucket_cuts(key, buckets).tolist(), np.full(len(key), NEVER)
    for bucket, told, answer in zip(replies["bucket"], replies["told"], replies["answer"], strict=True):
        a, b = cuts[bucket], cuts[bucket + 1]
        known = np.unpackbits(np.frombuffer(told, np.uint8), count=b - a).view(bool)
        found[a:b][known] = unpack(answer, np.int64)
    found, ends = found[place], np.cumsum([0, *map(len, asked)]).tolist()
    return [found[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def parse(rows: pd.DataFrame, replies: pd.DataFrame, length: int, buckets: int) -> tuple[list, list, list]:
    """The phrases of each text, the answers to their triggers, and the strings of phrases that differ from others."""
    powers = Powers(rows["size"])
    parsed = [Phrases(data, length, powers) for data in texts_of(rows)]
    answers = answers_to([p.trigger for p in parsed], replies, buckets)
    strings = []
    for p, answer in zip(parsed, answers, strict=True):
        strings.append(p.strings(np.flatnonzero(answer == DIFFER)))
        p.sums = None
    return parsed, answers, strings


def send_strings(rows: pd.DataFrame, replies: pd.DataFrame, length: int, buckets: int) -> pd.DataFrame:
    """Each open string of a group once, with its first document and how far its last one is from that."""
    found = [hashes for _, hashes in parse(rows, replies, length, buckets)[2]]
    key = np.concatenate([np.zeros(0, np.uint64), *found])
    doc = np.repeat(rows["doc"].to_numpy(np.int64), [len(f) for f in found])
    order, new = runs_of(key)
    doc = doc[order]
    first = np.minimum.reduceat(doc, new)
    return letters(int(rows["g"].iloc[0]) if len(rows) else 0, key[order][new], buckets,
                   doc=first, span=np.maximum.reduceat(doc, new) - first)


def cut_texts(rows: pd.DataFrame, replies: pd.DataFrame, length: int, buckets: int) -> pd.DataFrame:
    """Remove the repeated bytes of a group's documents."""
    parsed, answers, strings = parse(rows, replies[replies["kind"] == 0], length, buckets)
    firsts = answers_to([hashes for _, hashes in strings], replies[replies["kind"] == 1], buckets)
    out = []
    for doc, data, p, answer, (at, _), first in zip(rows["doc"], texts_of(rows), parsed, answers, strings, firsts, strict=True):
        change = np.zeros(len(data) + 1, np.int64)
        known = answer < doc
        np.add.at(change, p.start[known], 1)
        np.add.at(change, p.end[known] + length - 1, -1)
        again = at[first < doc]
        change[again] += 1
        change[again + length] -= 1
        gone = np.cumsum(change[:-1]) > 0
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out.append((doc, len(data), int(gone.sum()), spans, kept))
    return pd.DataFrame(out, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 50, digest: bool = False, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte within a string of ``length`` bytes that also starts in a document with a smaller key.

    Strings are judged on the texts as they came, overlaps count, and matches
    never cross documents. Returns the key, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed) and ``kept``, the remaining bytes, or with ``digest``
    their SHA-256 as ``kept_sha256``. A null text counts as empty; short texts stay whole.
    Rows with one key count as one document for each other. Rows with a null key are left out.

    Documents are dealt to groups of about 4 MB by key. Groups exchange one
    entry for each distinct trigger and, where needed, string, however often they have it;
    answers come in the order of the questions, without repeating them.
    """
    bytes_of = F.coalesce(F.col(text), F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = int(total // GROUP_BYTES) + 1
    dealt = docs.where(F.col(key).isNotNull()).select(
        F.pmod(F.xxhash64(key), F.lit(groups)).alias("g"), F.col(key).alias("doc"), F.octet_length(bytes_of).alias("size"),
        F.pandas_udf(squeeze, "binary")(bytes_of).alias("data")).repartition(groups, "g")
    asked = "g long, bucket long, key binary, "
    told = "g long, bucket long, told binary, answer binary"

    def ask_triggers(rows: pd.DataFrame) -> pd.DataFrame:
        return send_triggers(rows, length, groups)

    def ask_strings(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        return send_strings(rows, replies, length, groups)

    def cut(rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        found = cut_texts(rows, replies, length, groups)
        if digest:
            found["kept"] = [hashlib.sha256(kept).hexdigest() for kept in found["kept"]]
        return found.rename(columns={"kept": kept_name})

    kept_name = "kept_sha256" if digest else "kept"
    triggers = dealt.groupBy("g").applyInPandas(ask_triggers, asked + "phrase binary, doc binary, more binary")
    shared = triggers.groupBy("bucket").applyInPandas(answer_triggers, told).repartition(groups, "g")
    strings = dealt.groupBy("g").cogroup(shared.groupBy("g")).applyInPandas(ask_strings, asked + "doc binary, span binary")
    repeated = strings.groupBy("bucket").applyInPandas(answer_strings, told).repartition(groups, "g")
    replies = shared.withColumn("kind", F.lit(0)).union(repeated.withColumn("kind", F.lit(1)))
    result = dealt.groupBy("g").cogroup(replies.groupBy("g")).applyInPandas(
        cut, f"doc long, n_bytes long, n_removed long, n_spans long, {kept_name} {'string' if digest else 'binary'}")
    return result.withColumnRenamed("doc", key)
