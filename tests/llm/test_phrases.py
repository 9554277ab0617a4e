"""Phrases and their scores against counting by hand. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import refusalscope.llm.phrases as phrases
from refusalscope.llm.phrases import PhraseIndex, collocations


def by_hand(rows, longest, least, percent, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        scored = []
        for p, a in often.items():
            if inside[p] * 100 >= percent * a and inside[p]:
                continue
            cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up(n=300):
    rng = random.Random(5)
    words = ["a", "b", "C", "c", "ü", "Ü", "dd", "e-f", " x", "x"]
    glue = [" "] * 12 + [", ", ".", "\n", "\t", "  ", "\x1c "]
    rows = []
    for i in range(n):
        text = "".join(w for _ in range(rng.randrange(60)) for w in (rng.choice(words), rng.choice(glue)))
        rows.append((text + " New  York! " * (i % 3), rng.choice(["en", "de", None]), "x", 1))
    return [*rows, (None, "en", "x", 1), ("", None, "x", 1), ("...", "fr", "x", 1), rows[0], rows[0]]


@pytest.mark.parametrize(("longest", "shard"), [(2, 1 << 20), (3, 97), (3, 1 << 20), (4, 500)])
def test_ranked_phrases_match_counting_by_hand(table, monkeypatch, longest, shard):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    rows = made_up()
    source = table(rows, "text string, lang string, phrase string, count int")
    for top in (7, 2000):
        got = sorted(tuple(r) for r in collocations(source, max_words=longest, top=top).collect())
        assert got == by_hand([r[:2] for r in rows], longest, 10, 50, top)


def test_counts_beyond_64_bits_are_exact(spark, monkeypatch):
    a, b = 9_000_000_000_001, 7_000_000_000_003
    made = [("x", "", 0, 4 * a), ("x", "p", 1, a), ("x", "q", 1, a + 5), ("x", "p q", 2, b)]
    counted = spark.createDataFrame(made, "lang string, phrase string, length int, count long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counted)
    (row,) = collocations(counted).collect()
    assert row.score == 10**6 * b * b // (a * (a + 5)) and (row.a, row.l, row.r, row.n) == (b, a, a + 5, 4 * a)


def test_no_phrases(table):
    assert collocations(table([], "text string, lang string")).count() == 0
    assert collocations(table([(None, None), ("one", "en")], "text string, lang string")).count() == 0


def test_index_extends_to_both_sides():
    ids = np.array([int(c) for c in "1231230121203312012331"] + [0])
    index, text = PhraseIndex(ids, 4), ids.tolist()
    found = index.every()
    for length, left in enumerate([False, True, True, False], 1):
        found = index.extended(found, left)
        n = len(text) - length + 1
        want = Counter(p for p in (tuple(text[i : i + length]) for i in range(n)) if 0 not in p)
        assert Counter({tuple(w): c for w, c in zip(found.words.tolist(), found.count.tolist())}) == want
