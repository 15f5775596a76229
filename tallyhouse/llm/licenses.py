"""Detect license notices with an exact set-similarity join, using only DataFrame functions.

Applies the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008), to containment: the fraction of a template's distinct words that appear in a block of
text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    broadcast,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.functions.columns import with_expensive_columns
from tallyhouse.llm.tables import ascii_lower, select_texts
from tallyhouse.scratch import materialize

# The template index is broadcast, so the total template length is capped.
MAX_TEMPLATE_WORDS = 200_000

# Composite key that distinguishes different texts with the same id.
TEXT_KEY = ("doc_id", "text_hash")

# Matches runs of digits, a-z and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a license notice and the label assigned to matching documents."""

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        return re.findall(_WORD, self.text.encode().lower().decode())


# Standard phrases used to reference or quote common licenses.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy "
        "of this software and associated documentation files",
    ),
    LicenseTemplate("mpl-2", "Mozilla Public License 2.0"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


class LicenseScanResult(NamedTuple):
    """The output of ``scan_licenses``.

    Both DataFrames start with the ``TEXT_KEY`` columns. ``lengths`` has ``n_words`` for every row.
    ``matches`` has one row per (block, template) pair that meets the threshold: ``block_start``,
    ``template`` (its index in the template list), ``label``, ``containment`` and ``places`` (the
    word offsets of exact matches). Offsets are zero-based, and each exact match is reported in only
    one block.
    """

    lengths: DataFrame
    matches: DataFrame


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> LicenseScanResult:
    """Find every text block that contains at least ``threshold`` of a template's distinct words.

    Blocks are twice as long as the longest template and overlap by half, so any template-length
    passage fits in one block, regardless of line breaks. Words are ASCII-lowercased runs of digits,
    letters and non-ASCII characters. Only matches are shuffled, never the text itself.

    - A null or empty text has no words and no matches. Long texts are never truncated.
    - Rows with duplicate ids are reported separately by text. Rows with a null id are dropped.
    - Ties in word frequency are broken lexicographically, which does not affect the result.
    """
    template_lengths = [len(template.words) for template in templates]
    if (
        not template_lengths
        or min(template_lengths) == 0
        or sum(template_lengths) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Templates need a word each, and {MAX_TEMPLATE_WORDS:,} in all at most."
        )
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")

    words = regexp_extract_all(ascii_lower("text"), lit(_WORD), 0)
    keyed_df = select_texts(documents).withColumn("text_hash", xxhash64("text"))
    tokenized_df = with_expensive_columns(keyed_df, {"words": words}).drop("text")
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_stats_df = materialize(
        tokenized_df.select(
            *TEXT_KEY,
            size("words").cast("bigint").alias("n_words"),
            array_intersect(_word_array_literal(vocabulary), "words").alias("known"),
        ),
        "license-words",
    )
    token_order = _sort_by_document_frequency(doc_stats_df, vocabulary)
    entries = _build_index_entries(templates, token_order, threshold)
    blocks_df = _split_into_blocks(
        tokenized_df, token_order, entries, stride=max(template_lengths)
    )
    matches_df = _match_blocks_to_templates(
        blocks_df, entries, stride=max(template_lengths)
    )
    return LicenseScanResult(doc_stats_df.drop("known"), matches_df)


class _IndexEntry(NamedTuple):
    """A template's distinct words, rarest first, and the minimum overlap required to match."""

    template: LicenseTemplate
    tokens: list[str]
    needed: int

    @property
    def prefix(self) -> list[str]:
        """The prefix-filter tokens. A matching block must contain at least one of them."""
        return self.tokens[: len(self.tokens) - self.needed + 1]


def _word_array_literal(words: Sequence[str]) -> Column:
    """Build a constant word array from a single literal instead of one literal per word."""
    return split(lit(" ".join(words)), " ")


def _sort_by_document_frequency(
    doc_stats_df: DataFrame, vocabulary: list[str]
) -> list[str]:
    """Sort the template vocabulary by ascending document frequency across the whole corpus."""
    doc_freqs = dict(
        doc_stats_df.select(explode("known").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: doc_freqs.get(word, 0))


def _build_index_entries(
    templates: Sequence[LicenseTemplate], token_order: list[str], threshold: float
) -> list[_IndexEntry]:
    rank_by_word = {word: position for position, word in enumerate(token_order)}
    token_lists = [
        sorted(set(template.words), key=rank_by_word.get) for template in templates
    ]
    return [
        _IndexEntry(
            template, tokens, max(1, math.ceil(round(threshold * len(tokens), 9)))
        )
        for template, tokens in zip(templates, token_lists)
    ]


def _split_into_blocks(
    tokenized_df: DataFrame,
    token_order: list[str],
    entries: list[_IndexEntry],
    stride: int,
) -> DataFrame:
    """Split documents into overlapping blocks of words.

    ``tokens`` holds each block's distinct template words, rarest first. Documents that contain no
    prefix token from any template cannot match, so they are filtered out before splitting.
    """
    prefix_words = sorted({word for entry in entries for word in entry.prefix})
    blocks = transform(
        sequence(lit(0), greatest(size("words") - 1, lit(0)), lit(stride)),
        lambda start: struct(
            start.cast("bigint").alias("block_start"),
            F.slice("words", start + 1, 2 * stride).alias("block"),
        ),
    )
    candidates_df = tokenized_df.filter(
        arrays_overlap("words", _word_array_literal(prefix_words))
    )
    return with_expensive_columns(
        candidates_df.select(*TEXT_KEY, inline(blocks)),
        {"tokens": array_intersect(_word_array_literal(token_order), "block")},
    )


def _build_prefix_index(spark: SparkSession, entries: list[_IndexEntry]) -> DataFrame:
    """Build an inverted index with one row per (template, prefix token) pair."""
    rows = [
        struct(
            lit(template_id).alias("template"),
            lit(entry.template.label).alias("label"),
            lit(entry.needed).alias("needed"),
            _word_array_literal(entry.template.words).alias("wording"),
            _word_array_literal(entry.tokens).alias("template_tokens"),
            _word_array_literal(entry.prefix).alias("prefix"),
        )
        for template_id, entry in enumerate(entries)
    ]
    templates_df = spark.range(0, 1, 1, 1).select(inline(array(*rows)))
    return templates_df.select(
        "*", posexplode("prefix").alias("template_place", "token")
    )


def _match_blocks_to_templates(
    blocks_df: DataFrame, entries: list[_IndexEntry], stride: int
) -> DataFrame:
    min_required_overlap = min(entry.needed for entry in entries)
    num_tokens = size("tokens")
    required_overlap = col("needed")
    block_prefix = F.slice(
        "tokens", 1, greatest(num_tokens - min_required_overlap + 1, lit(0))
    )
    probes_df = blocks_df.select("*", posexplode(block_prefix).alias("place", "token"))

    passes_length_filter = num_tokens >= required_overlap
    max_overlap = least(
        num_tokens - col("place"), size("template_tokens") - col("template_place")
    )
    candidates_df = probes_df.join(
        broadcast(_build_prefix_index(blocks_df.sparkSession, entries)), "token"
    )
    candidates_df = candidates_df.filter(
        passes_length_filter & (max_overlap >= required_overlap)
    )

    shared_tokens = array_intersect("template_tokens", "tokens")
    # A pair can join on several tokens. Keep only the rarest to deduplicate without a shuffle.
    is_rarest_shared_token = get(shared_tokens, 0) == col("token")
    exact_match_offsets = F.filter(
        sequence(lit(0), lit(stride - 1)),
        lambda start: F.slice("block", start + 1, size("wording")) == col("wording"),
    )
    return candidates_df.filter(
        is_rarest_shared_token & (size(shared_tokens) >= required_overlap)
    ).select(
        *TEXT_KEY,
        "block_start",
        "template",
        "label",
        (size(shared_tokens) / size("template_tokens")).alias("containment"),
        transform(exact_match_offsets, lambda start: start + col("block_start")).alias(
            "places"
        ),
    )
