"""Toxic documents: a learned lexicon, matched despite misspellings.

The lexicon comes from labelled documents: words and word stems that toxic
documents use and clean ones do not. It is kept as a trie. A Levenshtein
automaton runs through the trie along with each word of a text, so a word that
is one edit away from a term is found without comparing it with every term.
Words that clean documents use are not taken for misspellings.

What a match means depends on its context: terms between a pair of quotation marks
or near words of reporting are quotations. Words of reporting are learned as well:
they stand near terms in clean documents and hardly ever in toxic ones. A
document's score is the share of toxic documents among labelled ones with the same
evidence.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refusalscope.sources.workspace import stored

_WORD = re.compile(r"[^\W\d_]+")
#: Words on each side of a match that tell how it is used.
WINDOW = 6
#: A quotation: a pair of marks in one line.
QUOTATION = re.compile(r"""\"[^"\n]{1,500}+\"|“[^”\n]{1,500}+”|„[^“”\n]{1,500}+[“”]|«[^»\n]{1,500}+»|»[^«\n]{1,500}+«|‹[^›\n]{1,500}+›""")
#: Kinds of evidence, from none to two or more exact terms.
NOTHING, QUOTED, MISSPELLED, ONCE, OFTEN = range(5)
STEM, WHOLE = 1, 2
#: Rows that a worker passes on at once.
FRAME = 1 << 15


def _frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows in frames of at most ``FRAME``, so that memory does not follow the number of texts in a batch."""
    rows = iter(rows)
    while some := list(islice(rows, FRAME)):
        yield pd.DataFrame(some, columns=columns)


def _word_uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every word of each text once, with the two words around its last use."""

    def uses() -> Iterator[tuple]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = _WORD.findall(text.lower())
                around = {word: f"{a} {b}" for a, word, b in zip(["", *words], words, [*words[1:], ""]) if len(word) >= 3}
                yield from ((word, toxic, pair) for word, pair in around.items())

    return _frames(uses(), ["word", "toxic", "around"])


def _stem_counts(rows: DataFrame) -> DataFrame:
    """For every word and beginning of a word: toxic rows (``bad``), clean rows (``good``), ``whole``, the toxic
    rows that have it as a whole word, and ``settings``, the different pairs of words around it in toxic rows."""
    words = (
        rows.select("text", "toxic")
        .mapInPandas(_word_uses, "word string, toxic int, around string")
        .groupBy("word", "around")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .groupBy("word")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count_if(F.col("bad") > 0).alias("settings"))
    )
    lengths = F.sequence(F.lit(3), F.least(F.length("word"), F.lit(24)))
    stems = F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n)))
    is_whole = F.col("word") == F.col("stem")
    return (
        words.select(stems.alias("stem"), "word", "bad", "good", "settings")
        .groupBy("stem")
        .agg(
            *[F.sum(c).alias(c) for c in ("bad", "good", "settings")],
            F.sum(F.when(is_whole, F.col("bad")).otherwise(0)).alias("whole"),
        )
    )


def _terms(stems: pd.DataFrame) -> pd.DataFrame:
    """The terms among all marked stems that share their first three letters."""
    kept = stems.set_index("stem")
    value = (kept["bad"] - kept["good"]).to_dict()
    longer: dict[str, list[str]] = {}
    for stem in value:
        longer.setdefault(stem[:-1], []).append(stem)
    terms = []
    for stem in sorted(value):
        if stem[:-1] in value:
            continue  # a shorter stem leads here
        # Go on while a single longer stem marks nearly as many rows.
        while further := [s for s in longer.get(stem, []) if value[s] >= 0.9 * value[stem]]:
            stem = max(further, key=lambda s: (value[s], s))
        terms.append((stem, WHOLE if kept["whole"][stem] >= 0.9 * kept["bad"][stem] else STEM))
    return pd.DataFrame(terms, columns=["term", "kind"])


def learn_lexicon(training: DataFrame, frequent: float = 0.02, min_surprise: float = 12.0) -> dict[str, int]:
    """Words and stems that mark toxic texts, each STEM (any ending follows) or WHOLE.

    ``training`` holds ``text`` and ``toxic`` (0 or 1). A term must occur in more
    than twice as many toxic rows as clean ones, and so unevenly that chance would
    do it once in exp(``min_surprise``) words. Terms in less than the share
    ``frequent`` of the toxic rows may be as rare as that test allows, but rows with
    the same words around the term count once: else every word of a toxic text
    that has a few near copies would be a term.
    """
    counts = training.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic, rows = int(counts[0]), int(counts[1])
    if not toxic or toxic == rows:
        return {}
    share = toxic / rows
    uses, good = F.col("uses"), F.col("good")
    n = uses + good
    surprise = uses * F.log(uses / (n * share)) + F.when(good > 0, good * F.log(good / (n * (1 - share)))).otherwise(0.0)
    marked = (
        _stem_counts(training)
        .withColumn("uses", F.when(F.col("bad") >= frequent * toxic, F.col("bad")).otherwise(F.col("settings")))
        .where((uses > 2 * good) & (surprise >= min_surprise))
    )
    terms = marked.groupBy(F.substring("stem", 1, 3)).applyInPandas(_terms, "term string, kind int")
    return {r["term"]: r["kind"] for r in terms.orderBy("term").collect()}


class TermMatcher:
    """Finds the lexicon's terms in words, with up to one edit; ``plain`` words are no misspellings.

    The trie and the automaton are walked together. A state is the set of trie
    nodes that the letters read so far can lead to, each with its edits; states
    and their transitions are made when a word first needs them.
    """

    def __init__(self, lexicon: dict[str, int], plain: frozenset[str] = frozenset()):
        self.plain = plain
        self.children: list[dict[str, int]] = [{}]
        self.ends = {}
        for term, kind in lexicon.items():
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = kind
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.dead = self._state(frozenset())
        self.start = self._state(self._closed({(0, 0)}))

    def _closed(self, nodes: set) -> frozenset:
        """Add what leaving out one letter of a term reaches; a node needs its fewest edits only."""
        nodes |= {(child, 1) for n, e in nodes if not e and n for child in self.children[n].values()}
        return frozenset((n, e) for n, e in nodes if not e or (n, 0) not in nodes)

    def _state(self, nodes: frozenset) -> int:
        if nodes not in self.states:
            self.states[nodes] = len(self.members)
            self.members.append(nodes)
            self.steps.append({})
        return self.states[nodes]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            if node < 0 or (self.ends.get(node) == STEM and not edits):
                reached.add((-1, 0))  # a stem was found; any ending may follow
                continue
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if not edits and node:  # the first letter of a term must be right
                reached |= {(child, 1) for child in children.values()} | {(node, 1)}
        to = self._state(frozenset({(-1, 0)}) if (-1, 0) in reached else self._closed(reached))
        self.steps[state][letter] = to
        return to

    def edits(self, word: str) -> int | None:
        """0 if the word is a term or begins with a stem, 1 if one edit makes it a term, else None."""
        state = self.start
        for letter in word:
            nxt = self.steps[state].get(letter)
            state = self._step(state, letter) if nxt is None else nxt
            if state == self.dead:
                return None
        edits = min((e for n, e in self.members[state] if n < 0 or n in self.ends), default=None)
        return None if edits and word in self.plain else edits


def evidence(text: str | None, matcher: TermMatcher, reporting: frozenset[str] = frozenset()) -> tuple[int, float]:
    """The kind of evidence a text holds, and its matches per word."""
    text = (text or "").lower()
    found = _WORD.findall(text)
    hits = {w: e for w in set(found) if (e := matcher.edits(w)) is not None}
    if not hits:
        return NOTHING, 0.0
    words = list(_WORD.finditer(text))
    quotations = [m.span() for m in QUOTATION.finditer(text)]
    begins = [start for start, _ in quotations]

    def quoted(at: int) -> bool:
        place = words[at].start()
        before = bisect_right(begins, place) - 1
        if before >= 0 and place < quotations[before][1]:
            return True
        return not reporting.isdisjoint(w[0] for w in words[max(0, at - WINDOW) : at + WINDOW + 1])

    matches = [(hits[m[0]], quoted(i)) for i, m in enumerate(words) if m[0] in hits]
    exact = sum(not edits and not harmless for edits, harmless in matches)
    if exact:
        kind = ONCE if exact == 1 else OFTEN
    else:
        kind = MISSPELLED if any(not harmless for _, harmless in matches) else QUOTED
    return kind, len(matches) / len(words)


#: The lexicon, plain words and matcher that a Python worker used last.
_MATCHER: tuple[dict[str, int], frozenset[str], TermMatcher] | None = None


def _matcher(lexicon: dict[str, int], plain: frozenset[str]) -> TermMatcher:
    global _MATCHER
    if _MATCHER is None or _MATCHER[:2] != (lexicon, plain):
        _MATCHER = lexicon, plain, TermMatcher(lexicon, plain)
    return _MATCHER[2]


def learn_plain_words(training: DataFrame, lexicon: dict[str, int]) -> frozenset[str]:
    """Words one edit away from a term that are words of their own.

    Clean rows of ``training`` use them, and toxic rows at most twice as many.
    """

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = _matcher(lexicon, frozenset())
        texts = ((toxic, set(_WORD.findall(text.lower()))) for batch in batches for text, toxic in zip(batch["text"], batch["toxic"]))
        return _frames(((toxic, w) for toxic, words in texts for w in words if matcher.edits(w) == 1), ["toxic", "word"])

    words = training.select("text", "toxic").mapInPandas(near, "toxic int, word string")
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    return frozenset(r["word"] for r in counts.where("good > 0 and bad <= 2 * good").select("word").collect())


def learn_reporting_words(training: DataFrame, lexicon: dict[str, int], plain: frozenset[str], min_surprise: float = 12.0) -> frozenset[str]:
    """Words near terms that show a harmless use.

    Of the rows of ``training`` with such a word near a term, more than four in five
    are clean, and more than chance would have once in exp(``min_surprise``) words.
    """

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = _matcher(lexicon, plain)

        def around() -> Iterator[tuple]:
            for batch in batches:
                for text, toxic in zip(batch["text"], batch["toxic"]):
                    words = _WORD.findall(text.lower())
                    if hits := {w for w in set(words) if matcher.edits(w) is not None}:
                        found = {w for i, hit in enumerate(words) if hit in hits for w in words[max(0, i - WINDOW) : i + WINDOW + 1]}
                        yield toxic, list(found - hits)

        return _frames(around(), ["toxic", "words"])

    rows = stored(training.select("text", "toxic").mapInPandas(near, "toxic int, words array<string>"), "words-near-terms")
    clean_share = rows.agg(F.avg(1 - F.col("toxic"))).first()[0]
    if not clean_share or clean_share == 1:
        return frozenset()
    good, bad = F.col("good"), F.col("bad")
    surprise = good * F.log(good / ((good + bad) * clean_share)) + F.when(
        bad > 0, bad * F.log(bad / ((good + bad) * (1 - clean_share)))
    ).otherwise(0.0)
    counts = (
        rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    return frozenset(r.word for r in counts.where((good > 4 * bad) & (surprise >= min_surprise)).select("word").collect())


def _with_evidence(
    rows: DataFrame, text_col: str, lexicon: dict[str, int], plain: frozenset[str], reporting: frozenset[str]
) -> DataFrame:
    @F.pandas_udf("kind int, density double")
    def find(texts: pd.Series) -> pd.DataFrame:
        matcher = _matcher(lexicon, plain)
        return pd.DataFrame([evidence(t, matcher, reporting) for t in texts], columns=["kind", "density"])

    return rows.withColumn("__evidence", find(F.col(f"`{text_col}`")))


class ToxicityModel:
    """A lexicon, plain words that resemble its terms, words of reporting, and the share of toxic documents by kind of evidence."""

    def __init__(self, lexicon: dict[str, int], plain: frozenset[str], reporting: frozenset[str], shares: list[float]):
        self.lexicon, self.plain, self.reporting, self.shares = lexicon, plain, reporting, shares

    def score(self, rows: DataFrame, text_col: str = "text", name: str = "score") -> DataFrame:
        """``rows`` with a score from 0 to 1 in column ``name``; a NULL or empty text holds no evidence.

        Among documents with the same evidence, more matches per word score
        higher by up to a hundredth.
        """
        share = F.element_at(F.array(*[F.lit(float(s)) for s in self.shares]), F.col("__evidence.kind") + 1)
        return (
            _with_evidence(rows, text_col, self.lexicon, self.plain, self.reporting)
            .withColumn(name, F.lit(0.99) * share + F.lit(0.01) * F.least(F.lit(1.0), F.col("__evidence.density")))
            .drop("__evidence")
        )


def fit_toxicity(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_rows: int = 20_000, seed: int = 42
) -> ToxicityModel:
    """Learn from labelled texts; about ``sample_rows`` of them, drawn by their hash, are used.

    Rows without a label are left out. Without toxic rows, every text scores near 0.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), (F.col(label_col) > 0).cast("int").alias("toxic")
    )
    share = min(1.0, sample_rows / max(1, rows.count()))
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    sample = stored(rows.where(drawn), "toxicity-sample")
    lexicon = learn_lexicon(sample)
    plain = learn_plain_words(sample, lexicon)
    reporting = learn_reporting_words(sample, lexicon, plain)
    seen = (
        _with_evidence(sample, "text", lexicon, plain, reporting)
        .groupBy("__evidence.kind")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .collect()
    )
    # Kinds that few labelled rows show lean to a prior: quotations are mostly harmless.
    prior = {NOTHING: 0.02, QUOTED: 0.2, MISSPELLED: 0.5, ONCE: 0.8, OFTEN: 0.9}
    counts = {r["kind"]: (r["toxic"], r["n"]) for r in seen}
    shares = [(counts.get(k, (0, 0))[0] + 4 * p) / (counts.get(k, (0, 0))[1] + 4) for k, p in prior.items()]
    return ToxicityModel(lexicon, plain, reporting, np.clip(shares, 0, 1).tolist())
