"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Any long run of letters and digits could be a key, a token or a password, and so
could anything given to a name like "password", but most are card numbers,
hashes, identifiers, joined words or plain text. A random forest,
trained on findings that people have labelled, tells them apart by their length,
how often the kind of character changes, how much of them dictionary words
cover, whether they stand in a path, and the words around them. The dictionary
is learned from the texts themselves.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At least 12 characters, with a digit or 24 characters long.
CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9]|[A-Za-z_+/-]{24})[A-Za-z0-9_+/-]{12,}={0,2}"
)
#: A name that something is assigned to, in code ("token = ") or in a sentence ("the password is ").
ASSIGNED = re.compile(
    r"""(?<![\w.-])([\w.-]++)["'`\])]*+(?:[^\S\n]*+[=:]++>?|[^\S\n]++(?:is|was)(?=[\s:])[^\S\n]*+:?)[^\S\n]*+"""
)
#: The same, seen from the value.
JUST_ASSIGNED = re.compile(r"""(?:[=:]>?|\s(?:is|was))["'`\s]*\Z""")
#: What is assigned: all between quotation marks, or up to a blank or the next assignment.
VALUE = re.compile(
    r"""(?P<quote>\"{3}|'{3}|["'`])(?P<quoted>(?:\\.|[^\\\n])*?)(?P=quote)
    |["'`]?(?P<bare>(?:(?![.,;](?:\s|\Z)|[&,;]["']?[\w.-]++["']?[=:])[^\s"'`]|(?<=\S)["'`](?=\S))++)""",
    re.X,
)
#: Words that often stand before a secret, and words that often stand before something harmless.
SECRET_WORDS = frozenset("access api apikey auth bearer credential key passwd password pwd secret token".split())
PLAIN_WORDS = frozenset("card checksum commit digest etag guid hash id isbn md5 order phone revision serial sha1 sha256 uuid version".split())
#: Parts of names and paths, which running text seldom has.
DICTIONARY = frozenset(
    """access account admin api app build cache class client code config content data default demo dev doc docs example
    file font group home html http https image img index info key lib license main model name node page path prod public
    release script server service source src static style system temp test token type user value version web www""".split()
)
#: A name that holds a secret word: "db_password", "apiToken", "KEY2", but not "author".
SECRET_NAME = re.compile(rf"(?i:{'|'.join(sorted(SECRET_WORDS, key=len, reverse=True))})(?:s|S)?(?![a-z])")
FEATURES = ["n_chars", "changes", "entropy", "digits", "covered", "in_path", "secret_word", "plain_word", "assigned"]

_NEAR = re.compile(r"[A-Za-z0-9]+")
_WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]+|[0-9]+")
_KIND = str.maketrans({c: "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in map(chr, range(128))})


def common_words(rows: DataFrame, text_col: str = "text", one_in: int = 10_000, n_words: int = 50_000) -> frozenset[str]:
    """Words that at least one text in ``one_in`` uses, with ``DICTIONARY``: what a candidate is compared with.

    Words have 3 to 20 letters of A to Z. All texts are counted. At most ``n_words`` are kept, those of most
    texts. Rare words stay on the executors, so what reaches the driver doesn't grow with the number of texts.
    """
    words = F.regexp_extract_all(F.lower(F.col(f"`{text_col}`")), F.lit("(?<![a-z0-9])[a-z]{3,20}(?![a-z0-9])"), F.lit(0))
    counts = rows.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").count()
    common = counts.where(F.col("count") >= rows.count() / one_in)
    return DICTIONARY | {r.word for r in common.orderBy(F.desc("count"), "word").limit(n_words).collect()}


def features(text: str, start: int, end: int, dictionary: frozenset[str] = DICTIONARY) -> tuple[float, ...]:
    """What the forest sees of a candidate, in the order of ``FEATURES``."""
    value = text[start:end]
    n = len(value)
    kinds = value.translate(_KIND)
    counts = Counter(value)
    before = text[max(0, start - 40) : start]
    near = {w.lower() for w in _NEAR.findall(before)[-3:] + _NEAR.findall(text[end : end + 40])[:2]}
    return (
        float(n),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        sum(c.isdigit() for c in value) / n,
        sum(len(w) for w in _WORD.findall(value) if w.lower() in dictionary) / n,
        float("/" in value or before.endswith(("/", "\\", ".", "@"))),
        float(not near.isdisjoint(SECRET_WORDS)),
        float(not near.isdisjoint(PLAIN_WORDS)),
        float(JUST_ASSIGNED.search(before) is not None),
    )


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where candidates start and end, in order: long runs, and all values given to secret words."""
    spans, covered = {m.span() for m in CANDIDATE.finditer(text)}, 0
    for name in ASSIGNED.finditer(text):
        if name.end() <= covered or not SECRET_NAME.search(name[1]) or not (value := VALUE.match(text, name.end())):
            continue  # an assignment inside a value is part of it
        kind = "bare" if value["quoted"] is None else "quoted"
        if value[kind].strip():
            spans.add(value.span(kind))
            covered = value.end()
    return sorted(spans)


def secret_candidates(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", dictionary: frozenset[str] = DICTIONARY
) -> DataFrame:
    """Every candidate: ``id``, ``start`` (characters before it), ``value_sha256`` and its features.

    A long run inside an assigned value is a candidate besides the value. The
    value itself is not passed on. NULL and empty texts have no candidates;
    repeated rows have theirs repeated. Other columns are ignored. Use the same
    ``dictionary`` (see ``common_words``) for fitting and for scoring.
    """
    source = rows.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    columns = ["id", "start", "value_sha256", *FEATURES]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (number, start, hashlib.sha256(text[start:end].encode()).hexdigest(), *features(text, start, end, dictionary))
                for number, text in zip(batch["id"], batch["text"])
                for start, end in candidate_spans(text or "")
            ]
            if found:
                yield pd.DataFrame(found, columns=columns)

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(find, f"id {kind}, start long, value_sha256 string, " + ", ".join(f"{f} double" for f in FEATURES))


def fit_secret_model(findings: DataFrame, sample_rows: int = 50_000, seed: int = 42) -> PipelineModel | None:
    """A forest fitted on candidates with a ``label`` (1: a secret), about ``sample_rows`` of them.

    Without labelled findings there is no model.
    """
    labelled = findings.where("label is not null").withColumn("label", F.col("label").cast("double"))
    if not (count := labelled.count()):
        return None
    share = min(1.0, sample_rows / count)
    drawn = F.pmod(F.xxhash64("value_sha256", "start", F.lit(seed)), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, probabilityCol="chances")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(labelled.where(drawn))


def score_candidates(candidates: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """Candidates with the probability of being a secret, ``score``, and ``is_secret``.

    Without a model, or with one that has seen no secret, every score is 0.
    """
    if model is None:
        score, scored = F.lit(0.0), candidates
    else:
        score, scored = F.coalesce(F.get(vector_to_array("chances"), F.lit(1)), F.lit(0.0)), model.transform(candidates)
    return scored.select("id", "start", "value_sha256", score.alias("score"), (score >= threshold).alias("is_secret"))
