"""Score texts with a hidden Markov language model trained on the corpus itself.

The vocabulary covers every word in the training texts and stays in a DataFrame. Frequent words and
the end-of-text token have their own emission symbols. All other words, including unseen ones, share
one rare-word symbol, whose probability is divided in proportion to their smoothed counts. That
factor is independent of the state, so the forward-backward passes only need a fixed-size model.
Tasks receive a bounded lookup table of word counts, and rarer words are scored with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.hidden_markov import (
    HmmParameters,
    add_expected_counts,
    log10_likelihoods,
    reestimate,
)
from tallyhouse.llm.tables import select_texts
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import leaves_only_its_result, materialize

# Two reserved symbol ids precede the frequent words. Words are never empty, so "" is end-of-text.
_END, _RARE, _FIRST_WORD = 0, 1, 2
_END_WORD = ""

# Longer words are scored by the join, which bounds the size of the lookup table sent to tasks.
_MAX_FREQUENT_WORD_BYTES = 64

_COUNTS_PER_ROW = 1 << 10
_SYMBOL_BYTES = 1 << 23

# Each lookup rehashes the whole lookup table, so amortize that cost over this many bytes of text.
_TEXT_BYTES = 1 << 24


@dataclass(frozen=True)
class ModelSettings:
    """Language model hyperparameters.

    ``symbols`` is the maximum number of emission symbols and ``smoothing`` is added to every count.
    ``listed_words`` is the number of word counts sent to tasks to reduce the join's input; it does
    not affect scores.
    """

    states: int = 8
    iterations: int = 4
    symbols: int = 1 << 16
    listed_words: int = 1 << 19
    smoothing: float = 0.1
    seed: int = 0


class _Lexicon(NamedTuple):
    """Per-symbol counts, plus the total and distinct training token counts."""

    counts: np.ndarray
    tokens: int
    distinct: int
    smoothing: float

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.counts) - 1)

    @property
    def total_mass(self) -> float:
        """The sum of all smoothed word counts, including one entry for out-of-vocabulary words."""
        return self.tokens + self.smoothing * (self.distinct + 1)

    @property
    def masses(self) -> np.ndarray:
        """The smoothed count of each symbol."""
        smoothed_counts = self.counts + self.smoothing
        num_rare_words = self.distinct - np.count_nonzero(self.counts)
        smoothed_counts[_RARE] += (
            self.tokens - self.counts.sum() + self.smoothing * num_rare_words
        )
        return smoothed_counts


@leaves_only_its_result
def score_texts(
    documents: DataFrame, is_training: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score every document.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token.
    Returns ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the whole text: ``base_score`` from a smoothed
    unigram model, and ``score`` from the hidden Markov model.

    - A null or blank text has only the end-of-text token. Scores are exact for any text length.
    - Duplicate rows are counted and scored separately. Rows with a null id are dropped, and a null
      ``is_training`` is treated as false.
    - If the training set is empty, every token is out of vocabulary and scores are still finite.
    """
    texts_df = select_texts(documents, is_training.eqNullSafe(True).alias("trained_on"))
    word_counts_df = _compute_word_counts(texts_df.filter("trained_on"))
    lexicon, frequent_words = _build_lexicon(word_counts_df, settings)
    encoded_df = texts_df.mapInArrow(
        partial(_encode, lexicon=lexicon, listed=frequent_words),
        "doc_id bigint, trained_on boolean, known bigint, gain double, symbols binary, "
        "rare array<struct<word: string, times: bigint>>",
    )
    encoded_df = materialize(
        encoded_df.withColumn("row", monotonically_increasing_id()), "symbols"
    )
    model = _train(encoded_df.filter("trained_on").select("symbols"), lexicon, settings)

    scored_df = encoded_df.drop("rare").mapInArrow(
        partial(_score, model=model, lexicon=lexicon),
        "doc_id bigint, trained_on boolean, row bigint, known bigint, gain double, "
        "n_tokens bigint, log_mass double, log_symbols double",
    )
    rare_scores_df = _score_rare_words(encoded_df, word_counts_df, settings.smoothing)
    log_gain = col("gain") + zeroifnull("rare_gain")
    return scored_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "trained_on",
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        lit(lexicon.tokens).cast("bigint").alias("train_tokens"),
        (
            col("log_mass")
            + log_gain
            - col("n_tokens") * math.log10(lexicon.total_mass)
        ).alias("base_score"),
        (col("log_symbols") + log_gain).alias("score"),
    )


def _compute_word_counts(texts_df: DataFrame) -> DataFrame:
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    return materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, limit=4 * arrays.SLICE_BYTES):
        tokens = arrays.tokenize_words(batch["text"])
        end_token = pa.array([_END_WORD], tokens.vocabulary.type)
        counts = np.append(np.bincount(tokens.codes), len(batch))
        yield pa.record_batch(
            {"word": pa.concat_arrays([tokens.vocabulary, end_token]), "count": counts}
        )


def _build_lexicon(
    word_counts_df: DataFrame, settings: ModelSettings
) -> tuple[_Lexicon, pa.Table]:
    """Build the lexicon and a lookup table of frequent words, whose top entries become symbols.

    Words seen only once never become symbols, so the model learns the probability of unseen words.
    """
    count = col("count")
    max_words = max(settings.symbols, settings.listed_words)
    is_eligible = octet_length("word").between(1, _MAX_FREQUENT_WORD_BYTES) & (
        count > 1
    )
    bucket = when(is_eligible, floor(log2(count))).otherwise(0)
    histogram = (
        word_counts_df.groupBy(bucket.alias("magnitude"))
        .agg(
            F.count("*").alias("words"),
            F.sum(count).alias("tokens"),
            F.sum(when(col("word") == _END_WORD, count).otherwise(0)).alias("ends"),
        )
        .collect()
    )
    # Rank only the top frequency buckets needed to reach max_words, not the whole vocabulary.
    min_bucket, cumulative_words = 1, 0
    for row in sorted(histogram, reverse=True):
        if cumulative_words < max_words:
            min_bucket = max(row.magnitude, 1)
            cumulative_words = cumulative_words + row.words
    frequent_df = (
        word_counts_df.filter(bucket >= min_bucket)
        .orderBy(count.desc(), "word")
        .limit(max_words)
    )
    frequent_words = frequent_df.toArrow().combine_chunks()
    vocab_size, num_tokens, end_count = (
        sum(row[name] for row in histogram) for name in ("words", "tokens", "ends")
    )
    symbol_counts = np.concatenate(
        [[end_count, 0], frequent_words["count"].to_numpy()]
    )[: settings.symbols]
    return (
        _Lexicon(symbol_counts, num_tokens, vocab_size, settings.smoothing),
        frequent_words,
    )


def _encode(
    batches: Iterable[pa.RecordBatch], lexicon: _Lexicon, listed: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Encode each text as packed symbol ids, using the frequent-word lookup table ``listed``.

    ``gain`` is the log10 score correction for words that are in the table but are not symbols.
    ``rare`` holds the words missing from the table, with their term frequencies.
    """
    log_gains = np.log10(listed["count"].to_numpy() / lexicon.smoothing + 1)
    symbol_ids = np.arange(len(log_gains)) + _FIRST_WORD
    is_symbol = symbol_ids < len(lexicon.counts)
    # Both arrays end with a fallback entry for words missing from the lookup table.
    log_gains = np.append(np.where(is_symbol, 0.0, log_gains), 0.0)
    symbol_ids = np.append(np.where(is_symbol, symbol_ids, _RARE), _RARE).astype(
        lexicon.symbol_type
    )

    for batch in arrays.slice_batches(batches, limit=_TEXT_BYTES):
        chunks = [
            (chunk, arrays.tokenize_words(chunk["text"]))
            for chunk in arrays.slice_batches([batch])
        ]
        vocabularies = [tokens.vocabulary for _, tokens in chunks]
        lookup_indices = pc.index_in(
            pa.chunked_array(vocabularies), listed["word"]
        ).fill_null(len(listed))
        indices_by_chunk = np.split(
            lookup_indices.to_numpy(), np.cumsum(list(map(len, vocabularies)))
        )
        for (chunk, tokens), word_indices in zip(chunks, indices_by_chunk):
            token_indices = word_indices.take(tokens.codes)
            unmatched_positions = np.flatnonzero(token_indices == len(listed))
            matched_counts = tokens.per_row - np.bincount(
                tokens.rows[unmatched_positions], minlength=len(chunk)
            )
            sequences = np.insert(
                symbol_ids.take(token_indices), tokens.per_row.cumsum(), _END
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "trained_on": chunk["trained_on"],
                    "known": matched_counts + (lexicon.counts[_END] > 0),
                    "gain": np.bincount(
                        tokens.rows, log_gains.take(token_indices), len(chunk)
                    ).astype(float),
                    "symbols": arrays.to_binary_array(
                        sequences, arrays.lengths_to_offsets(tokens.per_row + 1)
                    ),
                    "rare": _words_with_counts(tokens, unmatched_positions),
                }
            )


def _words_with_counts(tokens: arrays.Tokens, positions: np.ndarray) -> pa.Array:
    rows, codes, term_counts = arrays.count_per_row(
        tokens.rows[positions], tokens.codes[positions]
    )
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(np.bincount(rows, minlength=len(tokens.per_row))),
        pa.StructArray.from_arrays(
            [tokens.vocabulary.take(codes), term_counts], ["word", "times"]
        ),
    )


def _unpack_sequences(
    batches: Iterable[pa.RecordBatch], symbol_type: np.dtype
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch with its unpacked symbols and sequence lengths."""
    for batch in arrays.slice_batches(batches, "symbols", _SYMBOL_BYTES):
        data, offsets = arrays.to_byte_buffer(batch["symbols"])
        yield batch, data.view(symbol_type), np.diff(offsets) // symbol_type.itemsize


def _train(
    sequences_df: DataFrame, lexicon: _Lexicon, settings: ModelSettings
) -> HmmParameters:
    """Train the model with Baum-Welch.

    Per-partition counts are aggregated in a shuffle, so only the totals reach the driver.
    """
    num_states = settings.states
    num_symbols = len(lexicon.counts)
    emission_prior = lexicon.masses * num_symbols / lexicon.total_mass
    model = None
    for _ in range(settings.iterations + 1):
        count_partition = partial(
            _count_partition, model=model, lexicon=lexicon, settings=settings
        )
        totals = (
            sequences_df.mapInArrow(count_partition, "part int, counts array<double>")
            .repartition("part")
            .mapInArrow(_sum_parts, "part int, counts array<double>")
            .toArrow()
            .sort_by("part")
        )
        packed_counts = _zero_counts(num_states, num_symbols)
        packed_counts[totals["part"].to_numpy()] = arrays.to_padded_matrix(
            totals["counts"], _COUNTS_PER_ROW
        )
        model = reestimate(
            _as_parameters(packed_counts, num_states, num_symbols), emission_prior
        )
    return model


def _zero_counts(num_states: int, num_symbols: int) -> np.ndarray:
    return np.zeros(
        (
            math.ceil((1 + num_states + num_symbols) * num_states / _COUNTS_PER_ROW),
            _COUNTS_PER_ROW,
        )
    )


def _as_parameters(
    packed_counts: np.ndarray, num_states: int, num_symbols: int
) -> HmmParameters:
    """Return a zero-copy ``HmmParameters`` view of the packed count rows used for shuffling."""
    matrix = packed_counts.ravel()[
        : (1 + num_states + num_symbols) * num_states
    ].reshape(-1, num_states)
    return HmmParameters(
        matrix[0], matrix[1 : 1 + num_states], matrix[1 + num_states :]
    )


def _count_partition(
    batches: Iterable[pa.RecordBatch],
    model: HmmParameters | None,
    lexicon: _Lexicon,
    settings: ModelSettings,
) -> Iterator[pa.RecordBatch]:
    packed_counts = _zero_counts(settings.states, len(lexicon.counts))
    counts = _as_parameters(packed_counts, settings.states, len(lexicon.counts))
    for _, symbols, lengths in _unpack_sequences(batches, lexicon.symbol_type):
        if model is None:
            _add_initial_counts(counts, symbols, lengths, settings.seed)
        else:
            add_expected_counts(counts, model, symbols, lengths)
    part_ids = np.flatnonzero(packed_counts.any(axis=1)).astype(np.int32)
    yield pa.record_batch(
        {"part": part_ids, "counts": arrays.to_list_array(packed_counts[part_ids])}
    )


def _add_initial_counts(
    counts: HmmParameters, symbols: np.ndarray, lengths: np.ndarray, seed: int
) -> None:
    """Add initial counts, assigning each text to one state by hashing its most frequent word.

    Texts of the same language or type then start in the same few states. Random initialization
    would need many passes over the corpus to find that clustering.
    """
    start, transition, emission = counts
    rows, codes, term_counts = arrays.count_per_row(
        np.repeat(np.arange(len(lengths)), lengths), symbols
    )
    packed_top_symbols = np.zeros(len(lengths), np.int64)
    np.maximum.at(
        packed_top_symbols, rows, np.where(codes == _RARE, 0, term_counts << 32 | codes)
    )
    states = (
        arrays.splitmix64(packed_top_symbols & 0xFFFFFFFF | seed << 32) % len(start)
    ).astype(np.intp)
    start += np.bincount(states, minlength=len(start))
    np.add.at(emission, (codes, states[rows]), term_counts)
    # Spread 1% of transitions over all states so later passes can learn changes within a text.
    transition_probs = 0.99 * np.eye(len(start)) + 0.01 / len(start)
    transition += np.bincount(states, lengths, len(start))[:, None] * transition_probs


def _sum_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        rows = arrays.to_padded_matrix(batch["counts"], _COUNTS_PER_ROW)
        for part_id, counts in zip(batch["part"].to_pylist(), rows):
            totals[part_id] = totals.get(part_id, 0) + counts
    if totals:
        summed_counts = arrays.to_list_array(np.stack(list(totals.values())))
        yield pa.record_batch(
            {"part": pa.array(list(totals), pa.int32()), "counts": summed_counts}
        )


def _score(
    batches: Iterable[pa.RecordBatch], model: HmmParameters, lexicon: _Lexicon
) -> Iterator[pa.RecordBatch]:
    """Compute unigram and HMM scores, treating words without their own symbol as unseen.

    The caller corrects for this by adding ``gain`` and ``rare_gain``.
    """
    log_counts = np.log10(lexicon.counts + lexicon.smoothing)
    unseen_log_prob = math.log10(lexicon.smoothing / lexicon.masses[_RARE])
    for batch, symbols, lengths in _unpack_sequences(batches, lexicon.symbol_type):
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        rare_log_probs = unseen_log_prob * np.add.reduceat(
            symbols == _RARE, starts, dtype=np.int64
        )
        yield pa.record_batch(
            {
                name: batch[name]
                for name in ("doc_id", "trained_on", "row", "known", "gain")
            }
            | {
                "n_tokens": lengths,
                "log_mass": np.add.reduceat(log_counts[symbols], starts),
                "log_symbols": log10_likelihoods(model, symbols, lengths)
                + rare_log_probs,
            }
        )


def _score_rare_words(
    encoded_df: DataFrame, word_counts_df: DataFrame, smoothing: float
) -> DataFrame:
    """Return each row's count of in-vocabulary rare tokens and their log10 score correction."""
    matched_df = lookup(
        encoded_df.select("row", inline("rare")), word_counts_df, "word", "row", "inner"
    )
    log_gain = col("times") * log10(col("count") / smoothing + 1)
    return matched_df.groupBy("row").agg(
        F.sum("times").alias("rare_known"), F.sum(log_gain).alias("rare_gain")
    )
