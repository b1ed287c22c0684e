"""Licence notices in files, found through a positional index of the notices' rarest words."""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.native_text import words


class Notice(NamedTuple):
    """A notice as words, and the key phrase in it that a file must contain word for word."""

    label: str
    text: str
    key: str
    plain: bool = False  # the bare name of a licence


NOTICES = (
    Notice("mit", "mit license", "mit license", True),
    Notice("apache", "apache license", "apache license", True),
    Notice("gpl", "general public license", "general public license", True),
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("epl", "eclipse public license", "eclipse public license"),
    Notice("boost", "boost software license version 1 0", "boost software license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose",
           "permission to use copy modify and or distribute"),
    Notice("unlicense", "free and unencumbered software released into the public domain", "unencumbered software released"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
)


class Posting(NamedTuple):
    """The rarest and second rarest word of a key phrase, with positions in the notice."""

    word: str
    at: int
    second: str
    second_at: int
    key: list[str]
    key_at: int
    notice: list[str]
    label: str
    plain: bool


def rare_word_index(notices: tuple[Notice, ...] = NOTICES) -> list[Posting]:
    """Index each notice under the word of its key phrase with the highest inverse document frequency among notices."""
    files = Counter(word for n in notices for word in set(n.text.split()))
    index = []
    for n in notices:
        text, key = n.text.split(), n.key.split()
        key_at = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
        ranked = sorted(range(len(key)), key=lambda i: (-math.log(len(notices) / files[key[i]]), i))
        first, second = key_at + ranked[0], key_at + ranked[1]
        index.append(Posting(text[first], first, text[second], second, key, key_at, text, n.label, n.plain))
    return index


def _literal(index: list[Posting]) -> Column:
    def value(x):
        return F.array(*map(F.lit, x)) if isinstance(x, list) else F.lit(x)

    return F.array(*(F.struct(*(value(x).alias(name) for name, x in p._asdict().items())) for p in index))


def license_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Find licence notices in every document's whole text.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``notices``, an array of
    (label, start, plain, share): the word at which the key phrase starts (from
    0), whether it is a bare licence name, and the share of the notice's words found in
    their places around it.

    Every occurrence of a notice's rarest word proposes a place for the notice; it
    counts if the second rarest word stands at its relative position and the whole
    key phrase follows word for word. A row needs no other row, so nothing is
    shuffled. Null and empty texts have no words and no notices.
    """
    index = rare_word_index(notices)
    rare = ", ".join(f"'{w}'" for w in sorted({p.word for p in index}))
    split = docs.select(F.col("doc_id").cast("long"), words("text").alias("words"))
    hits = split.withColumn("hits", F.expr(f"""CASE WHEN arrays_overlap(words, array({rare})) THEN
        filter(transform(words, (w, i) -> CASE WHEN w IN ({rare}) THEN i END), i -> i IS NOT NULL) END"""))
    placed = hits.withColumn("index", _literal(index)).withColumn("notices", F.expr("""
        flatten(transform(coalesce(hits, array()), i -> transform(
            filter(index, p -> p.word = words[i] AND i >= p.at - p.key_at AND get(words, i - p.at + p.second_at) = p.second
                AND i - p.at + p.key_at >= 0 AND slice(words, greatest(i - p.at + p.key_at, 0) + 1, size(p.key)) = p.key),
            p -> named_struct('label', p.label, 'start', i - p.at + p.key_at, 'plain', p.plain, 'share',
                size(filter(sequence(0, size(p.notice) - 1), k -> get(words, i - p.at + k) = p.notice[k])) / size(p.notice)))))
        """))
    return placed.select("doc_id", F.size("words").cast("long").alias("n_words"), "notices")


def license_summary(found: DataFrame) -> DataFrame:
    """Sum up each document's notices: places of bare names, and labels of these and of all notices."""
    def labels(which: str) -> Column:
        return F.expr(f"array_join(array_sort(array_distinct(transform({which}, n -> n.label))), ',')")

    plain = found.withColumn("plain", F.expr("filter(notices, n -> n.plain)"))
    return plain.select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
        F.expr("CAST(array_min(transform(plain, n -> n.start)) AS long)").alias("first_word"),
        F.expr("CAST(array_max(transform(plain, n -> n.start)) AS long)").alias("last_word"),
        labels("plain").alias("base_labels"), labels("notices").alias("labels"),
        F.expr("coalesce(array_max(transform(notices, n -> n.share)), 0D)").alias("score"))
