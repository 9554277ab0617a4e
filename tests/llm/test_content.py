"""Page text, archives, URL rules, toxicity, secrets, benchmark search and mixing."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import re
import time
from collections import defaultdict

import pandas as pd
import pyarrow as pa
import pytest

from refusalscope.llm.decontamination import contained_items, drop_contaminated
from refusalscope.llm.html_text import main_text
from refusalscope.llm.mixing import mix, source_targets
from refusalscope.llm.secrets import CANDIDATE, FEATURES, fit_secret_model, score_candidates, secret_candidates
from refusalscope.llm import toxicity
from refusalscope.llm.toxicity import STEM, WHOLE, TermMatcher, evidence, fit_toxicity, learn_lexicon
from refusalscope.llm.urls import judge_urls
from refusalscope.llm.warc import read_archives, salvage, write_archives

LONG = "This is a long line of the article that it is easy to tell from a menu, as it has many of the stop words. "


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<nav><a href='/'>Home</a></nav>", ""),
        (f"<article><h1>Title</h1><p>{LONG}</p><p>Short.</p></article><footer>{LONG}</footer>", f"Title\n{LONG.strip()}\nShort."),
        (f"<div class='cookie-notice'>{LONG}</div><p>{LONG}<br>more &amp;\n more", f"{LONG}more & more"),
        (f"<script>var a='</p>'; if (1 < 2) x();</script><p>{LONG}</p>", LONG.strip()),
        (f"<article><p>{LONG}</p></article><section id=comments><p>{LONG}</p></section>", LONG.strip()),
        (f"<div id=content class='has-sidebar'><p>{LONG}</p></div><div class='sidebar'>{LONG}</div>", LONG.strip()),
        (f"<article><p>{LONG}</p><p><a href=x>See also the other part</a></p></article>", f"{LONG.strip()}\nSee also the other part"),
        ("<p>One line.</p><p>And one more.</p><nav>Menu</nav>", "One line.\nAnd one more."),
        ("<p>Tämä on pitkä rivi kielellä, jonka yleisiä sanoja luettelo ei tunne, mutta joka on silti tekstiä.</p>",
         "Tämä on pitkä rivi kielellä, jonka yleisiä sanoja luettelo ei tunne, mutta joka on silti tekstiä."),
        (f"<p title=it's>{LONG}</p><p title = 'a>b' class=\"x'\">it's</p>", f"{LONG.strip()}\nit's"),
        (f"<p>{LONG}</p><a href='never ended {LONG}", LONG.strip()),
        (f"<p>{LONG}</p>" + "<ul>" + "<li><a href='x'>Read this other page of ours now</a></li>" * 5 + "</ul>", LONG.strip()),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_made_up_pages_give_the_text_they_were_made_from():
    rng = random.Random(6)
    words = LONG.lower().rstrip(". ").split()
    around = ["<nav><a href=/>Home</a> Menu</nav>", "<aside>{}</aside>", "<div class='ad-box'>{}</div>", "<form>{}<input></form>", "<!-- {} -->", "<style>p > a {{}}</style>"]
    for _ in range(200):
        lines = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(rng.randrange(1, 9))]
        inside = "".join(f"<{t}>{x.replace(' ', rng.choice([' ', '  ', ' <b>', chr(10)]), 1)}</{t}>" + rng.choice(["", rng.choice(around).format(LONG)]) for x in lines for t in [rng.choice(["p", "h2", "blockquote"])])
        page = f"<html><body>{rng.choice(around).format(LONG)}<article>{inside}</article>{rng.choice(around).format(LONG)}</body></html>"
        assert main_text(page) == "\n".join(lines)


@pytest.mark.parametrize("part", ["<b>{}</i>", "<b ='", "<a href=\"x", "<p>x</p></div>", "<script>", "&amp", "<!--", "x "])
def test_time_follows_the_length_of_a_page(part):
    def seconds(n):
        began = time.process_time()
        main_text(part * n)
        return time.process_time() - began

    seconds(1000)
    assert min(seconds(40_000) for _ in range(3)) < 12 * min(seconds(10_000) for _ in range(3)) + 0.05


def test_archives_round_trip(spark, table, scratch_dir):
    pages = ["<p>one</p>", "<p>two\r\n\r\nWARC/1.1\r\n</p>", "<p>one</p>", None, "", "é" * 70_000]
    rows = [(i, f"http://example.com/{i}", h, "x") for i, h in enumerate(pages)] + [(9, None, "<p>one</p>", None)]
    rows += [(20, "http://example.com/" + "long/" * 20_000, "a", "x"), (21, "http://example.com/WARC/1.1", "b", "x")]
    write_archives(table(rows, "page_id long, url string, html string, id string"), f"{scratch_dir}/warc")
    got = {re.search(r"\d+", r.record_id)[0]: r for r in read_archives(spark, f"{scratch_dir}/warc").collect()}
    assert len(got) == len(rows) and all(r.damage is None for r in got.values())
    for page_id, url, html, _ in rows:
        record, body = got[str(page_id)], (html or "").encode()
        first = next(i for i, _, h, _ in rows if (h or "") == (html or ""))
        assert record.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (record.payload_bytes, record.url) == (len(body), url)
        assert (record.record_type, record.refers_to) == (
            ("response", None) if first == page_id else ("revisit", f"<urn:page:{first}>")
        )
        assert record.payload == (body if first == page_id else None)


def record(n: int) -> bytes:
    body = b"body %d" % n
    digest = base64.b32encode(hashlib.sha1(body).digest())
    return b"WARC/1.0\r\nWARC-Record-ID: %d\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        n, digest, len(body), body,
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reader_recovers_after_damage(pack):
    """Archives that are deliberately damaged: a changed byte, lost bytes and a cut end."""
    parts = [pack(record(n)) for n in range(6)]
    changed = bytearray(parts[1])
    changed[len(changed) // 2] ^= 0xFF
    data = b"".join([parts[0], bytes(changed), parts[2], parts[3][:20], parts[4], parts[5][:-9]])
    items = list(salvage(pa.PythonFile(io.BytesIO(data), mode="r")))
    assert [i["record_id"] for i in items if "damage" not in i] == ["0", "2", "4"]
    gaps = [(i["offset"], i["length"]) for i in items if "damage" in i]
    starts = [len(parts[0]), len(data) - len(parts[5]) + 9 - len(parts[4]) - 20, len(data) - len(parts[5]) + 9]
    assert gaps == list(zip(starts, [len(parts[1]), 20, len(parts[5]) - 9]))


def test_url_rules_match_brute_force(spark, table):
    rules = [("com", "/", "block"), ("a.com", "/x", "allow"), ("b.a.com", "/", "block"), ("org", "", "block"), (None, "/", "block")]
    urls = [None, "", "a.com/x", "http://A.com/x?y", "http://b.a.com/xy", "http://b.a.com/x/", "x://ba.com", "x://ba.com/", "s://org#x", "s://c.org/://com/"]
    rows = table([(u, "r", "h") for u in [*urls, urls[3]]], "url string, rule string, host string")
    judged = judge_urls(rows, spark.createDataFrame(rules, "host string, path string, verdict string"), most_words=8).collect()

    def judge(url):
        m = re.match(r".*?://([^/?#]*)([^?#]*)", url or "", re.S)
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [r for r in rules if r[0] and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
        return (url, host, path, best and best[0] + best[1], best[2] if best else "allow")

    assert sorted(map(str, ((r.page.url, r.host, r.path, r.rule, r.verdict) for r in judged))) == sorted(
        map(str, map(judge, [*urls, urls[3]]))
    )


def test_terms_are_found_despite_one_edit():
    matcher = TermMatcher({"numbskull": WHOLE, "oaf": WHOLE, "dunder": STEM}, plain=frozenset({"oat"}))
    found = {w: matcher.edits(w) for w in ("numbskull", "numskull", "numbsskull", "numbskoll", "nunbskoll", "oaf", "oat", "dunderhead", "dunde", "x")}
    assert (matcher.edits("oaaf"), matcher.edits("of")) == (1, 1)
    assert found == {
        "numbskull": 0, "numskull": 1, "numbsskull": 1, "numbskoll": 1, "nunbskoll": None, "oaf": 0, "oat": None,
        "dunderhead": 0, "dunde": 1, "x": None,
    }


def test_quoted_terms_are_weaker_evidence():
    matcher = TermMatcher({"numbskull": WHOLE})
    kinds = [evidence(t, matcher)[0] for t in (None, "you numbskull", 'the word "numbskull" is old', "you numskull", "numbskull numbskull")]
    assert kinds[0] < kinds[2] < kinds[3] < kinds[1] < kinds[4]


def test_only_terms_between_paired_marks_are_quoted():
    matcher = TermMatcher({"numbskull": WHOLE})
    quoted = ['"a numbskull"', "„numbskull“", "«the numbskull»", "x “numbskull” y"]
    meant = ['"hey" you numbskull "lol"', 'a "b\nnumbskull" c', "I said you are a numbskull"]
    assert {evidence(t, matcher)[0] for t in quoted} == {evidence('"numbskull"', matcher)[0]} != {evidence("numbskull", matcher)[0]}
    assert {evidence(t, matcher)[0] for t in meant} == {evidence("numbskull", matcher)[0]}


def test_words_of_reporting_are_learned(table):
    """Made-up insults; those near a made-up verb of saying stand in clean texts."""
    rng = random.Random(9)
    rows = []
    for i in range(1200):
        words = [rng.choice(["sun", "moon", "tree", "river"]) + rng.choice("abcdefgh") for _ in range(12)]
        if i % 3 == 0:
            words[6] = "blorgus"
            if harmless := i % 15 == 0:
                words[4] = "verbed"
        rows.append((" ".join(words), int(i % 3 == 0 and not harmless)))
    model = fit_toxicity(table(rows, "text string, toxic int"))
    assert model.reporting == {"verbed"}
    unseen = table([("they verbed blorgus", 0), ("you blorgus", 1)], "text string, toxic int")
    assert all((r.score >= 0.3) == bool(r.toxic) for r in model.score(unseen).collect())


def test_toxicity_learns_unknown_terms(table):
    """Made-up insults in made-up sentences."""
    rng = random.Random(2)
    rows = []
    for i in range(800):
        words = [rng.choice(["sun", "moon", "tree", "river", "stone", "cloud", "field", "grass"]) + rng.choice("abcdefgh") for _ in range(30)]
        if toxic := i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["blorgus", "snarfling", "quoxes", "quoxing", "quoxly"])
        rows.append((i, " ".join(words), int(toxic)))
    labelled = table([*rows, (900, None, None), (901, None, 0)], "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled.where("doc_id % 2 = 0 or toxic is null"))
    scored = model.score(labelled).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in scored)
    assert fit_toxicity(labelled.limit(0)).score(labelled).where("score >= 0.3").count() == 0


def test_short_terms_are_found_misspelled_but_not_in_plain_words(table):
    """A made-up insult, and a plain word one edit away from it."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words = [rng.choice(["river", "stone", "cloud", "field"]) + rng.choice("abcdefgh") for _ in range(20)]
        words[rng.randrange(20)] = "snarf" if i % 4 == 0 else "scarf"
        rows.append((" ".join(words), int(i % 4 == 0)))
    model = fit_toxicity(table(rows, "text string, toxic int"))
    unseen = table([("you snorf", 1), ("you snarrf", 1), ("a scarf", 0), ("a stone", 0)], "text string, toxic int")
    assert all((r.score >= 0.3) == bool(r.toxic) for r in model.score(unseen).collect())


def test_terms_of_a_rare_language_are_learned(table):
    """Made-up insults: one in most toxic rows, twelve in about one of a hundred each."""
    rng = random.Random(5)
    rare = [a + b for a in ("zwick", "plomp", "krutz", "vrell") for b in ("abo", "ine", "oth")]
    rows = []
    for i in range(6000):
        words = [rng.choice(["river", "stone", "cloud", "field"]) + rng.choice("abcdefgh") for _ in range(8)] + [f"{i}"]
        if i % 4 == 0:
            words[rng.randrange(8)] = rare[i // 32 % 12] if i % 32 < 4 else "blorgus"
        rows.append((" ".join(words), int(i % 4 == 0)))
    lexicon = learn_lexicon(table(rows, "text string, toxic int"))
    matcher = TermMatcher(lexicon)
    assert [matcher.edits(w) for w in ["blorgus", *rare]] == [0] * 13


def test_word_uses_leave_a_worker_in_small_frames():
    """One batch of many texts, made up of numbered words."""
    words = [f"{a}{b}{c}" for a in "abcdefgh" for b in "klmnopqr" for c in "stuvwxyz"]
    batch = pd.DataFrame({"text": [" ".join(words)] * 200, "toxic": [0, 1] * 100})
    frames = list(toxicity._word_uses(iter([batch, batch[:0], batch])))
    assert max(map(len, frames)) <= toxicity.FRAME
    uses = pd.concat(frames)
    assert uses.groupby(["word", "toxic"]).size().eq(200).all() and len(uses) == 400 * len(words)


def test_learning_reads_each_text_once(table, monkeypatch):
    """Made-up words; a second pass over a text would take time and another Python worker for each task."""
    training = table([("a scarf", 0), ("you snarf", 1), ("they verbed snarf", 0)], "text string, toxic int")
    plans = []

    def noted(run):
        def wrapper(rows, *args):
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
            return run(rows, *args)

        return wrapper

    monkeypatch.setattr(type(training), "collect", noted(type(training).collect))
    monkeypatch.setattr(toxicity, "stored", noted(toxicity.stored))
    assert toxicity.learn_plain_words(training, {"snarf": WHOLE}) == {"scarf"}
    toxicity.learn_reporting_words(training, {"snarf": WHOLE}, frozenset({"scarf"}))
    passes = [len(re.findall("MapInPandas|ArrowEvalPython", plan)) for plan in plans]
    assert passes[:2] == [1, 1]


def test_secret_model_on_unseen_findings(spark, table):
    """Made-up credentials next to made-up numbers."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        value = "".join(rng.choice("0123456789abcdefXYZ") for _ in range(32)) + "1"
        number = str(rng.randrange(10**15, 10**16))
        rows.append((i, f"say password = {value} now" if i % 2 else f"the card {number} is here", i % 2))
    table_ = table([*rows, (500, None, None), (501, "", None)], "doc_id long, text string, label int")
    found = secret_candidates(table_).join(table_.selectExpr("doc_id as id", "label"), "id")
    assert found.count() == 400
    scored = score_candidates(found.where("id >= 200"), fit_secret_model(found.where("id < 200"))).collect()
    assert sum(r.is_secret == bool(r.id % 2) for r in scored) / len(scored) > 0.95
    assert fit_secret_model(found.limit(0)) is None
    assert score_candidates(found, None).where("is_secret").count() == 0
    assert CANDIDATE.search("a" * 100_000) and len(FEATURES) == 9


def shingles(text, n=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def test_contained_items_match_brute_force(table):
    rng = random.Random(6)

    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    items = [" ".join(words(n)) for n in (5, 8, 30, 60, 200)] + ["too short", None, ""]
    texts = [None, "", " ".join(words(300_000))]
    for item in items[:5]:
        texts.append(" ".join(words(50)) + " " + item.upper().replace(" ", ", ") + "! " + " ".join(words(50)))
        cut = item.split()
        cut[len(cut) // 2] = "changed"
        texts.append(" ".join(cut))
    documents = table([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, shingle int, item_id string")
    bench = table([*enumerate(items), (None, texts[4])], "item_id long, text string")
    got = {(r.id, r.item_id) for r in contained_items(documents, bench).collect()}
    wanted = {
        (d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
        if (s := shingles(item)) and len(s & shingles(t)) >= 0.8 * len(s)
    }
    assert got == wanted and len(got) > 5
    left = drop_contaminated(documents, bench)
    assert left.columns == documents.columns and {r.doc_id for r in left.collect()} == set(range(len(texts))) - {d for d, _ in wanted}


def test_short_items_and_scripts_without_spaces(table):
    items = ["four words in all", "two words", "一二三四五六七八", "语言"]
    texts = ["There are FOUR words, in all!", "four words in", "two\nwords", "two other words", "前一二三四五六七八后", "一二三四五六七", "x语言x", "语x言"]
    documents, bench = (table(list(enumerate(t)), f"{i} long, text string") for i, t in (("doc_id", texts), ("item_id", items)))
    assert {(r.id, r.item_id) for r in contained_items(documents, bench).collect()} == {(0, 0), (2, 1), (4, 2), (6, 3)}
    # Three of an item's four shingles are not enough.
    assert {r.doc_id for r in drop_contaminated(documents, bench).collect()} == {0, 1, 2, 3, 5, 6, 7}


def test_mix_meets_every_target(table):
    rng = random.Random(7)
    rows = [(i, "w " * rng.choice([0, 1, 5, 50, 400]), rng.choice(["a", "b", "c", "d", None, "big", "big", "big"])) for i in range(3000)]
    rows += [(1, None, "a"), (1, "x y", "a"), (1, "x y", "a"), (None, "x", "é")]
    documents = table([(*r, 5) for r in rows], "doc_id long, text string, source string, size int")
    first, again = ([tuple(r) for r in mix(documents).orderBy("__row").collect()] for _ in range(2))
    assert first == again and len(first) == len(rows)
    got = mix(documents).collect()
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    taken, sizes = defaultdict(int), defaultdict(int)
    for r, row in zip(sorted(got, key=lambda r: r["__row"]), documents.collect()):
        taken[row.source] += r.taken
        sizes[row.source] += r["size"]
    # Targets by repeated sharing of what the sources cannot take.
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > 2 * sizes[s]}
        for s in full or free:
            target[s] = 2 * sizes[s] if full else weight[s] * unit
        left -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    assert all(abs(taken[s] - target[s]) <= 2 for s in order)
    assert mix(documents.limit(0)).count() == 0


def test_sources_that_fill_up_together_get_their_whole_share(table):
    sizes = table([("a", 100, 1), ("b", 10, 1), ("c", 10, 1), ("d", 100, 1)], "source string, source_size long, n_docs long")
    targets = source_targets(sizes, (5, 2, 1, 5), 1.5, 2).collect()
    assert {r.source: round(r.target, 6) for r in targets} == {"a": 145, "b": 20, "c": 20, "d": 145}
