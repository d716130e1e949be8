"""Language identification by character models with Kneser-Ney smoothing."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.samples import sampled_rows
from quotewise.llm.words import WordIds, sums_per_text, text_slices

LETTERS = re.compile(r"[^\W\d_]+")
ORDER = 4
DISCOUNT = 0.75
BASE = np.uint64(0x9E3779B97F4A7C15)
KEPT_WORDS = 1_000_000
UNKNOWN = "und"


def hash_gram(gram: str) -> int:
    """The hash of a character sequence: its last character counts once, the one before BASE times, and so on."""
    h = 0
    for char in gram:
        h = (h * int(BASE) + ord(char) + 1) % 2**64
    return h


def kneser_ney(words: Counter) -> tuple[dict[str, float], dict[str, float], float]:
    """Log probabilities of seen sequences, log weights of their contexts for unseen ones, and that of a new character.

    Probabilities are interpolated over all orders. Below the highest order, a
    sequence counts by how many different characters come before it.
    """
    counts = [Counter() for _ in range(ORDER + 1)]
    for word, n in words.items():
        text = f" {word} "
        for i in range(1, len(text)):
            for size in range(1, min(ORDER, i + 1) + 1):
                counts[size][text[i - size + 1:i + 1]] += n if size == ORDER or size == i + 1 else 0
    for size in range(ORDER, 1, -1):
        for gram in counts[size]:
            counts[size - 1][gram[1:]] += 1
    log_p: dict[str, float] = {}
    log_rest: dict[str, float] = {}
    alphabet = len(counts[1]) + 1
    p_lower: dict[str, float] = defaultdict(lambda: 1 / alphabet)
    for size in range(1, ORDER + 1):
        totals, kinds = Counter(), Counter()
        for gram, n in counts[size].items():
            totals[gram[:-1]] += n
            kinds[gram[:-1]] += 1
        rest = {context: DISCOUNT * kinds[context] / totals[context] for context in totals}
        p = {gram: (n - DISCOUNT) / totals[gram[:-1]] + rest[gram[:-1]] * p_lower[gram[1:]] for gram, n in counts[size].items()}
        log_p |= {gram: float(np.log(x)) for gram, x in p.items()}
        log_rest |= {context: float(np.log(x)) for context, x in rest.items()}
        p_lower = p
    return log_p, log_rest, log_rest.get("", 0.0) - float(np.log(alphabet))


class LanguageModels:
    """One character model a language over a shared, sorted array of hashes."""

    def __init__(self, words_of: dict[str, Counter]) -> None:
        self.languages = sorted(words_of)
        models = [kneser_ney(words_of[language]) for language in self.languages]
        grams = {hash_gram(g): g for log_p, log_rest, _ in models for g in [*log_p, *log_rest]}
        self.hashes = np.array(sorted(grams), np.uint64)
        ordered = [grams[h] for h in self.hashes.tolist()]
        self.log_p = np.array([[m[0].get(g, np.nan) for m in models] for g in ordered], np.float32)
        self.log_rest = np.array([[m[1].get(g, 0.0) for m in models] for g in ordered], np.float32)
        self.new_char = np.array([m[2] for m in models], np.float32)
        self.sharpness, self.least_score = 1.0, 0.0

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word, with the space after it, in every language."""
        codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        space = codes == 33
        place = np.arange(len(codes))
        begun = np.maximum.accumulate(np.where(space, place, 0))
        reach = np.where(space, place - np.r_[0, begun[:-1]], place - begun)
        found = np.empty((len(codes), len(self.languages)), np.float32)
        found[:] = self.new_char
        h = np.zeros(len(codes), np.uint64)
        context = np.full(len(codes), -1)
        for size in range(1, ORDER + 1):
            inside = np.flatnonzero((reach >= size - 1) & (place >= 1))
            h[inside] += codes[inside - size + 1] * np.uint64(pow(int(BASE), size - 1, 2**64))
            at = np.minimum(np.searchsorted(self.hashes, h[inside]), len(self.hashes) - 1)
            hit = self.hashes[at] == h[inside]
            if size > 1:
                before = context[inside - 1]
                rest = np.where((before >= 0)[:, None], self.log_rest[before], 0)
                found[inside] += rest
            p = self.log_p[at]
            seen = hit[:, None] & ~np.isnan(p)
            found[inside] = np.where(seen, p, found[inside])
            context = np.full(len(codes), -1)
            context[inside] = np.where(hit, at, -1)
            if size == 1:
                context[0] = int(np.searchsorted(self.hashes, np.uint64(33)))
        ends = np.flatnonzero(space)[1:]
        return sums_per_text(found[1:].astype(np.float64), np.diff(np.r_[0, ends]))

    def judge(self, totals: np.ndarray, n_chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of lowest cross-entropy a character, and how sure that is, from 0 to 1."""
        entropy = -totals / np.maximum(n_chars, 1)[:, None]
        weight = np.exp(-self.sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
        return entropy.argmin(axis=1), weight.max(axis=1) / weight.sum(axis=1)


def text_words(text: str) -> list[str]:
    """Runs of letters in lower case. The pattern also takes signs such as a half or a raised two, which are no letters."""
    small = text.lower()
    words = LETTERS.findall(small)
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in small).split()


def train_models(rows: list[tuple[str, str]], reject: float = 0.01) -> LanguageModels | None:
    """Models from pairs of text and language; every fifth text is held back to calibrate the scores.

    Scores are sharpened to fit how often the models are right, and
    ``least_score`` is exceeded by all but a share ``reject`` of the right answers.
    """
    words_of: dict[str, Counter] = defaultdict(Counter)
    held = []
    for i, (text, language) in enumerate(rows):
        words = text_words(text or "")
        if i % 5 == 4 and language in words_of:
            held.append((words, language))
        elif words:
            words_of[language].update(words)
    if not words_of:
        return None
    models = LanguageModels(words_of)
    held = [(words, language) for words, language in held if words]
    if held:
        totals = np.array([models.score_words(words).sum(axis=0) for words, _ in held])
        n_chars = np.array([sum(map(len, words)) + len(words) for words, _ in held])
        truth = np.array([models.languages.index(language) for _, language in held])
        losses = []
        grid = [2.0**i for i in range(8)]
        for models.sharpness in grid:
            best, score = models.judge(totals, n_chars)
            losses.append(-np.log(np.where(best == truth, score, 1 - score) + 1e-6).mean())
        models.sharpness = grid[int(np.argmin(losses))]
        best, score = models.judge(totals, n_chars)
        if (best == truth).any():
            models.least_score = float(np.quantile(score[best == truth], reject))
    return models


def identify_languages(docs: DataFrame, training: DataFrame, rows_per_language: int = 400,
                       key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Predict the language of every whole text.

    Models learn from at most ``rows_per_language`` texts of each language in
    ``training``. Adds ``lang_pred``, ``score`` (0 to 1) and ``accepted``: false
    for texts that resemble no learnt language as clearly as known texts do. A
    text that is null, has no letter, or meets no trained model gets ``und`` and score 0.
    Other columns stay; ones with these names are replaced.
    """
    sample = sampled_rows(training.where(F.col(language).isNotNull() & F.col(text).isNotNull()),
                          rows_per_language, key, language, [text, language])
    models = train_models([tuple(row) for row in sorted(sample, key=lambda r: (r[1], r[0]))])

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids = WordIds()
        scores = np.zeros((0, len(models.languages) if models else 0))
        for batch in batches:
            texts, parts = batch.tolist(), []
            for start, end in text_slices(texts):
                words = [text_words(t) for t in texts[start:end]]
                if len(ids) > KEPT_WORDS:
                    ids, scores = WordIds(), scores[:0]
                sizes = np.array([len(w) for w in words], np.int64)
                flat = [w for of_text in words for w in of_text]
                if not models or not flat:
                    parts.append(pd.DataFrame({"lang_pred": [UNKNOWN] * len(words), "score": 0.0, "accepted": False}))
                    continue
                found, new = ids.number(flat)
                if new:
                    scores = np.concatenate([scores, models.score_words(new)])
                lengths = np.fromiter(map(len, flat), np.int64, len(flat)) + 1
                best, score = models.judge(sums_per_text(scores[found], sizes), sums_per_text(lengths, sizes))
                names = np.where(sizes > 0, np.array(models.languages, object)[best], UNKNOWN)
                score = np.where(sizes > 0, score, 0.0)
                parts.append(pd.DataFrame({"lang_pred": names, "score": score,
                                           "accepted": (sizes > 0) & (score >= models.least_score)}))
            yield pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "score": [], "accepted": []})

    judged = docs.withColumn("_language", identify(F.coalesce(F.col(text), F.lit(""))))
    return judged.withColumns({c: F.col("_language")[c] for c in ("lang_pred", "score", "accepted")}).drop("_language")
