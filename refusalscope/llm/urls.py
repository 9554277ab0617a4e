"""URL block and allow lists: a blocked Bloom filter in front of an exact join.

A rule names a host and a path, such as ``example.com/ads/``. It fits its host
and all subdomains when the URL's path starts with the rule's path. Of the rules
that fit, the longest decides.

Every URL is turned into the keys under which a rule for it could be listed: a
suffix of its host with a prefix of its path. A Bloom filter over the listed
keys lets through the few that may be listed, and an exact join on host and path
then removes its false positives. The filter is *blocked*: all bits of a key lie
in one 64-bit word, so a test reads a single word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refusalscope.llm.rows import ROW, numbered, stored

BITS_PER_KEY = 6


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other characters are left alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; '' without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word_and_mask(key: Column, words: int) -> tuple[Column, Column]:
    """The filter word of a key and its bits in that word."""
    spread = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int"), mask


def _bloom_filter(rules: DataFrame, words: int) -> Column:
    """The filter's words in order, as a single value of ``words`` times 8 bytes."""
    word, mask = _word_and_mask(F.struct("rule_host", "rule_path"), words)
    filled = rules.select(word.cast("long").alias("id"), mask.alias("mask")).groupBy("id").agg(F.bit_or("mask").alias("mask"))
    every = rules.sparkSession.range(words).join(filled, "id", "left")
    in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("mask", F.lit(0).cast("long")).alias("mask"))))
    return every.agg(in_order["mask"]).scalar()


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", most_words: int = 1 << 20
) -> DataFrame:
    """Every row of a stored table with ``host``, ``path``, the deciding ``rule`` and its ``verdict``.

    ``rules`` holds ``host``, ``path`` and ``verdict``. Hosts are compared in
    lower case. Of two fitting rules of equal length the one with the longer
    host decides; of rules listed twice, the smaller verdict. A URL that no rule
    fits, a NULL URL and one without ``://`` get the ``default`` verdict and no
    rule. The filter has a word for every eight rules, up to ``most_words``; a
    longer list only sends more keys to the exact join. Pages without a possible
    rule stay in place.

    The result holds the input's columns under ``page`` and the four above, so
    column names cannot clash. Repeated rows are judged one by one.
    """
    listed = stored(
        rules.where("host is not null and path is not null")
        .groupBy(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"))
        .agg(F.min("verdict").alias("rule_verdict")),
        "url-rules",
    )
    words = min(most_words, max(16, listed.count() // 8))
    bloom = _bloom_filter(listed, words)

    def labels(host: str) -> Column:
        return F.size(F.split(host, r"\."))

    # Single values with few entries: rules have few lengths, in labels and in characters.
    lengths = {
        "host_labels": listed.agg(F.collect_set(labels("rule_host"))).scalar(),
        "path_lengths": listed.agg(F.collect_set(F.length("rule_path"))).scalar(),
    }
    url = F.col(f"`{url_col}`")
    parts = numbered(pages.select(url_host(url).alias("host"), url_path(url).alias("path"))).withColumns({"labels": labels("host"), **lengths})
    suffixes = F.transform(
        F.filter("host_labels", lambda n: n <= F.col("labels")), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)
    )
    prefixes = F.transform(
        F.filter("path_lengths", lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    keys = F.flatten(
        F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.struct(h.alias("rule_host"), p.alias("rule_path"))))
    )
    word, mask = _word_and_mask(F.col("key"), words)
    may_be_listed = F.element_at(bloom, word + 1).bitwiseAND(mask) == mask
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    fits = stored(
        parts.select(ROW, F.explode(keys).alias("key"))
        .where(may_be_listed)
        .select(ROW, "key.*")
        .join(listed, ["rule_host", "rule_path"])
        .groupBy(ROW)
        .agg(F.max(rank).alias("fit")),
        "fitting-rules",
    )
    return (
        numbered(pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page")))
        .join(fits, ROW, "left")
        .withColumn("url", F.col("page").getField(url_col))
        .select(
            "page", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
            F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict"),
        )
    )
