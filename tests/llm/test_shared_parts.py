"""Line dedup, phrase collocations and the conversation prefix tree against brute-force versions.

All texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quotewise.llm.collocations import PhraseFilter, Tokens, frequent_phrases, proposed_and_border, top_collocations
from quotewise.llm.conversation_trie import prefix_tree
from quotewise.llm.line_runs import LOWEST_ID, drop_shared_lines

DOCUMENT = "doc_id long, text string, lang string, line_a string, count int, phrase string"
CONVERSATION = "conv_id long, turns array<struct<role string, text string>>, node string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANKS = " \t\n\x0b\x0c\r"


def _documents(spark, rows):
    """Rows of id, text and language, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "x", 1, None) for row in rows], DOCUMENT)


def _without_shared_lines(rows, min_docs=3, min_chars=20):
    def key(line):
        return line.strip(BLANKS).translate(ASCII_LOWER)

    rows = [(LOWEST_ID if doc is None else doc, text or "") for doc, text, _ in rows]
    held = defaultdict(set)
    for doc, text in rows:
        for line in text.split("\n"):
            held[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(held[key(x)]) < min_docs or max(held[key(x)]) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


def test_shared_lines_equal_brute_force(spark):
    rng = random.Random(3)
    lines = [f"Line number {i} of some shared page" for i in range(12)] + ["short", "", "ÉCOLE ligne assez longue, dite École", "  \tLINE number 1 of some shared page \r"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 8))), "en") for i in range(60)]
    rows += [(None, "\n".join(lines), "en"), (61, None, None), (62, "", "en"), rows[5], (7, lines[0], "en"), (63, "\n".join(lines * 200), "en")]
    got = drop_shared_lines(_documents(spark, rows), batches=3).collect()
    assert Counter((LOWEST_ID if r["doc_id"] is None else r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got) == _without_shared_lines(rows)


def test_line_dedup_of_an_empty_table(spark):
    assert drop_shared_lines(_documents(spark, [])).count() == 0


def _phrase_counts(rows, max_words):
    found, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            parts = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(parts)
            for n in range(1, max_words + 1):
                found[lang or "und"].update(zip(*(parts[i:] for i in range(n)), strict=False))
    return found, words


def _collocations(rows, first, min_count, max_words):
    found, words = _phrase_counts(rows, max_words)
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and counts[p[i:j]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, _, left, right = min((1000 * a * words[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:first], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)] + ["New York", "new york city", "Ünion", "a\tb", "x,y"]
    rows = [(i, " ".join(rng.choices(vocabulary, weights=[40 - j for j in range(35)], k=60)) + rng.choice([".", "\n", "!"]), rng.choice(["en", "de", None]))
            for i in range(90)]
    return rows + [(90, None, "en"), (91, "", "fr"), (92, "one two three four five six " * 2_000, "en"), rows[0], (93, "  . , ", "es")]


@pytest.mark.parametrize("sample_parts", [1, 3, 1_000_000])
def test_frequent_phrases_do_not_depend_on_the_sample(spark, prose, sample_parts):
    got = frequent_phrases(_documents(spark, prose), min_count=8, max_words=4, sample_parts=sample_parts).where("n_words > 0").collect()
    found, _ = _phrase_counts(prose, 4)
    want = {(lang, " ".join(p), a) for lang, counts in found.items() for p, a in counts.items() if a >= 8}
    assert sorted((r["lang"], r["phrase"], r["count"]) for r in got) == sorted(want)


def test_rare_phrases_are_counted_without_their_words():
    every = PhraseFilter(np.full(1024, 2**64 - 1, np.uint64))
    found = list(proposed_and_border(Tokens("en", ["a b a b. a"]), every, range(1, 4)))
    assert [sorted(f["count"].to_pylist()) for f in found] == [[2, 3], [1, 2], [1, 1]]
    assert all(f.schema.names == ["hash", "count"] and f.nbytes == 12 * len(f) for f in found)


def test_collocations_equal_brute_force(spark, prose):
    got = top_collocations(_documents(spark, prose), first=25, min_count=8)
    assert sorted(tuple(r) for r in got.collect()) == _collocations(prose, 25, 8, 5)


def test_collocations_of_an_empty_table(spark):
    assert top_collocations(_documents(spark, [])).count() == 0


def _tree(conversations):
    members, children = defaultdict(list), defaultdict(list)
    paths = [(-1 if conv is None else conv, tuple((role or "", text or "") for role, text in turns or ())) for conv, turns in conversations]
    for conv, path in paths:
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    ends = {node: ",".join(str(c) for c in sorted(c for c, path in paths if path == node)) for node in members}
    return Counter((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(ends[n].encode()).hexdigest()) for n in members)


def test_prefix_tree_equals_brute_force(spark):
    rng = random.Random(9)
    turns = [("user", "hello there"), ("assistant", "hi you and you"), ("user", ""), (None, None), ("a", "b c"), ("ab", " c")]
    rows = [(i * 7_001, rng.choices(turns, k=rng.randint(0, 5))) for i in range(80)]
    rows += [(i, [turns[0], turns[1]]) for i in range(600_000, 600_040)] + [(None, [turns[0]]), (3, None), rows[4], (7_001, [turns[4]] * 50)]
    got = prefix_tree(spark.createDataFrame([(*row, "x") for row in rows], CONVERSATION))
    assert Counter(tuple(r) for r in got.collect()) == _tree(rows)


def test_prefix_tree_of_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], CONVERSATION)).count() == 0
