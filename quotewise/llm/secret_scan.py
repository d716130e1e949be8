"""Secret scans: fixed patterns, and a linear-chain conditional random field that tags further secrets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.invented_secrets import invented_secret, look_alike, plain_word
from quotewise.llm.samples import sampled_rows
from quotewise.llm.words import WordIds, text_slices

KEYWORD = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Finds the texts with a match of any of them, in Spark's regular expressions.
ANY_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
KINDS = ("assign", "access", "hex")
TAGGED = "tagged"
WORD = re.compile(r"\S+")

OUTSIDE, BEGIN, INSIDE = range(3)
HEX_BYTES = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
SHAPES = 22
CUE = re.compile(r"bearer|authorization|credential|private|passphrase|pwd|login", re.I | re.A)
MAIL = re.compile(r"[^@/:]+@[\w-]+(\.[\w-]+)+")
LOGIN_LINK = re.compile(r"://[^/@:]+:[^/@]+@")
SMALL_RUN = re.compile(r"[a-z]{5}")
# Runs of plain words with invented examples in them that are added to those of the sampled texts.
INVENTED_RUNS = 2000
# Runs around the patterns' matches are repeated up to this number, so that a few are not lost among the invented ones.
LEAST_MATCHED_RUNS = INVENTED_RUNS // 10
KEPT_WORDS = 500_000


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every match of the fixed patterns, in order; cheap tests spare most texts the search."""
    found = []
    small = text.lower()
    if any(word in small for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if b"x" * 24 in text.encode().translate(HEX_BYTES):
        found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def shape(word: str) -> list[float]:
    """The features of a word: its length, the kinds of its characters, and marks that go with secrets."""
    bare = word.strip("\"'`,;()[]{}<>")
    digits = sum(c.isdigit() for c in bare)
    letters = sum(c.isalpha() for c in bare)
    kinds = (digits > 0) + any(c.isupper() for c in bare[1:]) + any(c.islower() for c in bare)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(bare, bare[1:], strict=False))
    switches = changes + sum(a.islower() != b.islower() for a, b in zip(bare, bare[1:], strict=False))
    login = LOGIN_LINK.search(bare) is not None
    return [1.0, len(bare) >= 8, len(bare) >= 16, len(bare) >= 24, digits >= 3, digits > 0 and letters > 0, kinds >= 2,
            kinds == 3, changes >= 4, changes >= 8, letters == len(bare) > 0, word in ("=", ":", ":=", "=>"),
            KEYWORD.search(word) is not None, "=" in word[:-1] or ":" in word[:-1], word[:1] in "\"'`", "/" in word or "@" in word,
            len(bare) >= 10 and 3 * switches >= len(bare), SMALL_RUN.search(bare) is not None, MAIL.match(bare) is not None,
            login, not login and ("://" in bare or bare.startswith("www.")), CUE.search(word) is not None]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def cross(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How often each pair of entries goes together, over all runs and words."""
    return x.reshape(-1, x.shape[-1]).T @ y.reshape(-1, y.shape[-1])


class SecretTagger:
    """A conditional random field over the words of a text with the tags outside, begin and inside.

    A word's score for a tag adds up its own shape, those of both neighbours and
    how much the whole text looks like code or settings.
    """

    def __init__(self) -> None:
        self.own, self.before, self.after = (np.zeros((SHAPES, 3)) for _ in range(3))
        self.file, self.step = np.zeros((2, 3)), np.zeros((3, 3))

    def emissions(self, shapes: np.ndarray, file: np.ndarray) -> np.ndarray:
        scores = shapes @ self.own + file @ self.file
        scores[..., 1:, :] += shapes[..., :-1, :] @ self.before
        scores[..., :-1, :] += shapes[..., 1:, :] @ self.after
        return scores

    def fit(self, shapes: np.ndarray, file: np.ndarray, tags: np.ndarray, rounds: int = 80, rate: float = 0.5) -> None:
        """Raise the likelihood of the tags of many equally long runs of words (Adagrad on exact gradients)."""
        n, length, _ = shapes.shape
        truth = np.eye(3)[tags]
        file = np.repeat(file[:, None, :], length, axis=1)
        params = [self.own, self.before, self.after, self.file, self.step]
        squares = [np.full(p.shape, 1e-6) for p in params]
        for _ in range(rounds):
            e = self.emissions(shapes, file)
            a, b = e.copy(), np.zeros_like(e)
            for t in range(1, length):
                a[:, t] += log_sum(a[:, t - 1, :, None] + self.step, 1)
            for t in range(length - 2, -1, -1):
                b[:, t] = log_sum(self.step + (e[:, t + 1] + b[:, t + 1])[:, None, :], 2)
            total = log_sum(a[:, -1], 1)
            miss = truth - np.exp(a + b - total[:, None, None])
            pairs = np.exp(a[:, :-1, :, None] + self.step + (e + b)[:, 1:, None, :] - total[:, None, None, None])
            moves = cross(truth[:, :-1], truth[:, 1:]) - pairs.sum(axis=(0, 1))
            slopes = [cross(shapes, miss), cross(shapes[:, :-1], miss[:, 1:]), cross(shapes[:, 1:], miss[:, :-1]),
                      cross(file, miss), moves]
            for p, s, slope in zip(params, squares, slopes, strict=True):
                slope = slope / n - 1e-3 * p
                s += slope**2
                p += rate * slope / np.sqrt(s)

    def tag(self, emissions: np.ndarray) -> list[tuple[int, int]]:
        """First and last word of every secret on the best path (Viterbi).

        A word so surely outside that no neighbour's tag could change it cuts the
        chain there, so the search visits only the few words between such cuts.
        """
        swing = 2 * (self.step.max() - self.step.min())
        open_words = np.flatnonzero(emissions[:, OUTSIDE] - emissions[:, 1:].max(axis=1) <= swing)
        spans: list[tuple[int, int]] = []
        for run in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1) if len(open_words) else []:
            first, last = int(run[0]), int(run[-1])
            best = emissions[first] + (self.step[OUTSIDE] if first else 0)
            came = []
            for t in range(first + 1, last + 1):
                ways = best[:, None] + self.step
                came.append(ways.argmax(axis=0))
                best = ways.max(axis=0) + emissions[t]
            if last + 1 < len(emissions):
                best = best + self.step[:, OUTSIDE]
            tags = [int(best.argmax())]
            for back in reversed(came):
                tags.append(int(back[tags[-1]]))
            for i, tag in enumerate(reversed(tags), first):
                if tag == BEGIN or (tag == INSIDE and not (spans and spans[-1][1] == i - 1)):
                    spans.append((i, i))
                elif tag == INSIDE:
                    spans[-1] = (spans[-1][0], i)
        return spans


def bare_span(text: str, start: int, end: int) -> tuple[int, int, str]:
    """A tagged span without the quotes, brackets and commas around it."""
    words = text[start:end]
    return start + len(words) - len(words.lstrip("\"'`([{<")), start + len(words.rstrip("\"'`,;.)]}>")), TAGGED


def file_features(text: str, n_words: int) -> list[float]:
    marks = text.count("=") + text.count("{") + text.count(";")
    return [float(marks > 0), float(20 * marks > n_words)]


def invented_run(rng: Random, words: list[str], window: int) -> tuple[list[str], list[int]]:
    """A run of the given words with an invented secret, a look-alike or both put into it, and its tags."""
    run, tags = words[:window], [OUTSIDE] * window
    for _ in range(rng.randint(0, 2)):
        run[rng.randrange(window)] = look_alike(rng)
    if rng.random() < 0.6:
        phrase, before = invented_secret(rng)
        at = rng.randint(0, window - len(phrase))
        run[at:at + len(phrase)] = phrase
        tags[at + before] = BEGIN
    return run, tags


def train_tagger(texts: list[str], window: int = 12, seed: int = 42) -> SecretTagger:
    """Learn from invented secrets of kinds that the fixed patterns miss, and from what those find in the texts.

    The texts give runs of words around the patterns' matches, and
    surroundings for invented secrets and look-alikes; further ones stand among plain made-up words.
    """
    rng, shapes, files, tags, matched = Random(seed), [], [], [], []

    def add(run: list[str], labels: list[int], file: list[float]) -> None:
        shapes.append([shape(w) for w in run])
        tags.append(labels)
        files.append(file)

    for text in texts:
        words = [(m.start(), m.end(), m[0]) for m in WORD.finditer(text)]
        if len(words) < window:
            continue
        label = [OUTSIDE] * len(words)
        for start, end, _ in pattern_spans(text):
            inside = [i for i, (a, b, _) in enumerate(words) if a < end and b > start]
            for i in inside:
                label[i] = INSIDE if i > inside[0] or label[i] == INSIDE else BEGIN
        file = file_features(text, len(words))
        chosen = {max(0, min(i - window // 2, len(words) - window)) for i, x in enumerate(label) if x == BEGIN}
        for first in sorted(chosen):
            matched.append(len(tags))
            add([w for _, _, w in words[first:first + window]], label[first:first + window], file)
        first = rng.randint(0, len(words) - window)
        if not any(label[first:first + window]):
            add(*invented_run(rng, [w for _, _, w in words[first:first + window]], window), file)
    for _ in range(INVENTED_RUNS):
        run, labels = invented_run(rng, [plain_word(rng) for _ in range(window)], window)
        add(run, labels, [float(rng.random() < 0.3), float(rng.random() < 0.1)])
    for i in matched * (LEAST_MATCHED_RUNS // max(1, len(matched)) - 1):
        for rows in (shapes, files, tags):
            rows.append(rows[i])
    tagger = SecretTagger()
    tagger.fit(np.array(shapes, float), np.array(files), np.array(tags))
    return tagger


def scan_secrets(docs: DataFrame, training_rows: int = 4000, mask: str | None = None,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Adds ``secrets``, an array of ``kind``, ``start`` and ``end`` (characters, end
    exclusive) in order of place. Kinds ``assign``, ``access`` and ``hex`` come from
    fixed patterns. ``tagged`` ones are found by the random field, which learns from invented secrets and
    from the patterns' matches in at most ``training_rows`` texts, up to half of them with a match however rare those are; they are whole words without quotes or brackets around them, and
    may reach beyond a pattern's match, but never lie within one.
    With ``mask``, the text has every secret replaced by that string, overlapping ones by a single one. A null text has an empty
    list and stays null. Rows are scanned by themselves; an existing column ``secrets`` is replaced.
    """
    present = docs.where(F.col(text).isNotNull()).withColumn("_matched", F.col(text).rlike(ANY_PATTERN))
    tagger = train_tagger(sorted(row[0] for row in sampled_rows(present, training_rows // 2, key, "_matched", [text])))

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids, table = WordIds(), np.zeros((0, 9), np.float32)
        weights = np.concatenate([tagger.own, tagger.before, tagger.after], axis=1)
        for batch in batches:
            texts, found = batch.tolist(), []
            for start, end in text_slices(texts):
                if len(ids) > KEPT_WORDS:
                    ids, table = WordIds(), table[:0]
                words = [t.split() for t in texts[start:end]]
                numbers, new = ids.number([w for of_text in words for w in of_text])
                if new:
                    table = np.concatenate([table, (np.array([shape(w) for w in new], np.float32) @ weights).astype(np.float32)])
                scores, at = table[numbers], 0
                for t, of_text in zip(texts[start:end], words, strict=True):
                    own = scores[at:at + len(of_text)]
                    at += len(of_text)
                    e = own[:, :3] + np.array(file_features(t, len(of_text))) @ tagger.file
                    e[1:] += own[:-1, 3:6]
                    e[:-1] += own[1:, 6:]
                    spans, tagged = pattern_spans(t), tagger.tag(e)
                    if tagged:
                        places = [m.span() for m in WORD.finditer(t)]
                        extra = [bare_span(t, places[a][0], places[b][1]) for a, b in tagged]
                        spans += [s for s in extra if s[0] < s[1] and not any(a <= s[0] and s[1] <= b for a, b, _ in spans)]
                        spans.sort(key=lambda s: (s[0], (*KINDS, TAGGED).index(s[2])))
                    found.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
            yield pd.Series(found, dtype=object)

    scanned = docs.withColumn("secrets", scan(F.coalesce(F.col(text), F.lit(""))))
    if mask is None:
        return scanned
    cut = F.aggregate(
        "secrets", F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda s, x: F.when(x["start"] < s["at"], F.struct(s["done"].alias("done"), F.greatest(s["at"], x["end"]).alias("at"))).otherwise(F.struct(
            F.concat(s["done"], F.substring(F.col(text), s["at"] + 1, x["start"] - s["at"]), F.lit(mask)).alias("done"),
            x["end"].alias("at"))),
        lambda s: F.concat(s["done"], F.substring(F.col(text), s["at"] + 1, F.length(text))))
    return scanned.withColumn(text, F.when(F.size("secrets") > 0, cut).otherwise(F.col(text)))
