"""Exact and near duplicates, repeated passages and connected components."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from refusalscope.llm.components import connected_components
from refusalscope.llm.exact import drop_exact_duplicates, exact_duplicates
from refusalscope.llm.repeats import previous_factors, remove_repeats
from refusalscope.llm.simhash import drop_near_duplicates, fingerprint, linked_codes, near_duplicates
from refusalscope.llm.textbytes import BLOCK_BYTES

# The extra columns have the names that the operators use inside.
ODD = "doc_id long, text string, id string, run int, count int"


def odd_rows(texts):
    return [(i, t, "x", 1, 2) for i, t in enumerate(texts)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates_match_grouping(table, keep):
    texts = ["a", "b", "a", None, "", "A", "a ", "b", "x" * 100_000, "x" * 100_000]
    rows = [*odd_rows(texts), (2, "a", None, None, None), (None, "b", None, None, None), (None, "only", None, None, None)]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    got = exact_duplicates(table(rows, ODD), keep=keep, runs=64, fan_in=4).collect()
    assert len(got) == len(rows)
    best = min if keep == "smallest" else max
    want = {
        hashlib.sha256(t.encode()).hexdigest(): (best((i for i in ids if i is not None), default=None), len(ids))
        for t, ids in groups.items()
    }
    assert all(want[r.sha256] == (r.keep_id, r.group_size) for r in got)
    kept = Counter(r.sha256 for r in got if r.kept)
    assert kept == Counter(dict.fromkeys(want, 1))


def test_one_row_of_each_text_stays(table):
    rows = table([*odd_rows(["a", "b", "a", None, ""]), (0, "a", "x", 1, 2), (0, "a", "x", 1, 2)], ODD)
    left = drop_exact_duplicates(rows)
    assert left.columns == rows.columns
    assert sorted((r.text or "") for r in left.collect()) == ["", "a", "b"]
    assert drop_exact_duplicates(rows.limit(0)).count() == 0


def simhash(text, words):
    """The fingerprint by its definition, bit by bit."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i : i + size]), 42) for i in range(len(tokens) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n\t ", "One", "a b c", "é É ü\x0bA B C d", "w x y z " * 50])
def test_fingerprint(text):
    assert fingerprint(text, 4) == simhash(text, 4)


def components(codes, distance):
    root = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= distance:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_index_links_what_brute_force_links():
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(8)]
    codes = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(60)})
    a, b = linked_codes(np.array(codes, np.uint64), np.zeros(len(codes), int), 4)
    found = dict(zip(a.tolist(), b.tolist()))
    wanted = components(codes, 4)
    groups = defaultdict(set)
    for code, root in zip(codes, wanted):
        groups[root].add(found.get(code, code))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_near_duplicates_match_brute_force(table):
    rng = random.Random(5)
    base = [[rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(120)] for _ in range(12)]
    texts = [None, "", "one two", *(" ".join(b) for b in base)]
    for words in base:
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(120)] = "changed"
            texts.append(" ".join(changed))
    got = {r.id: r.component_id for r in near_duplicates(table(odd_rows(texts), ODD), words=4, max_distance=4).collect()}
    wanted = components([simhash(t, 4) for t in texts], 4)
    assert got == dict(enumerate(wanted))


def test_one_of_each_near_group_stays(table):
    text = " ".join(f"w{i}" for i in range(300))
    rows = table([*odd_rows([text, text + " end", "other words here now", None, ""]), (0, text, "x", 1, 2)], ODD)
    left = drop_near_duplicates(rows)
    assert left.columns == rows.columns and left.count() == 3
    assert drop_near_duplicates(rows.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 140)]
    rows = connected_components(spark.createDataFrame([*chain, *star, (200, 200), (7, 8)], "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}


def without_repeats(texts, length, keep_first):
    """Mark every byte of every repeated stretch, by a dictionary of all stretches."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    first, out = set(), []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            stretch = t[i : i + length]
            if seen[stretch] > 1 and (not keep_first or stretch in first):
                gone[i : i + length] = b"\1" * length
            first.add(stretch)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [9, 20, 64])
@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("group_runs", [1, 3, 1000])
def test_repeated_passages_match_brute_force(table, length, keep_first, group_runs):
    rng = random.Random(length)
    words = ["ab", "ba", "abc", "xyz", "q" * 7, "hello world ", "é"]
    texts = ["".join(rng.choice(words) for _ in range(rng.randint(0, length * 2))) for _ in range(40)]
    texts += [texts[0], texts[1][: length + 5] + "ZZ" + texts[2][-length - 7 :], "", None, "a" * (3 * length)]
    got = remove_repeats(table(odd_rows(texts), ODD), length=length, keep_first=keep_first, group_runs=group_runs).collect()
    wanted = without_repeats([(t or "").encode() for t in texts], length, keep_first)
    assert {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == dict(enumerate(wanted))


def test_passage_in_very_long_text(table):
    rng = random.Random(1)
    long = "".join(chr(rng.randint(97, 122)) for _ in range(1_300_000))
    rows = table(odd_rows([long, "start " + long[BLOCK_BYTES - 400 : BLOCK_BYTES + 100] + " end"]), ODD)
    got = {r.id: r.n_removed for r in remove_repeats(rows, length=200, keep_first=False).collect()}
    assert got == {0: 500, 1: 500}


def test_previous_factors_match_brute_force():
    rng = random.Random(12)
    for _ in range(50):
        text = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 40)))
        order = sorted(range(len(text)), key=lambda i: text[i:])

        def common(i, j):
            return next((k for k, (a, b) in enumerate(zip(text[i:], text[j:])) if a != b), len(text) - max(i, j))

        shared = np.array([0, *(common(i, j) for i, j in zip(order, order[1:]))])
        factors = dict(zip(order, previous_factors(np.array(order), shared).tolist()))
        assert factors == {i: max((common(i, j) for j in range(i)), default=0) for i in range(len(text))}
    assert not len(previous_factors(np.zeros(0, int), np.zeros(0, int)))
