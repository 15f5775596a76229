"""Language-agnostic text quality statistics, computed per document."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    Tokens,
    to_byte_buffer,
    count_per_row,
    splitmix64,
    tokenize_words,
)

_BYTE_CLASSES = {
    "lower_share": string.ascii_lowercase.encode(),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t\v\f",
    "break_share": b"\r\n",
    "stop_share": b".",
    "comma_share": b",;:",
    "emphasis_share": b"!?",
    "quote_share": b"\"'()-",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}

STATISTICS = (
    "bytes",
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "lines",
    "mean_line_bytes",
    "distinct_line_share",
    "closed_line_share",
)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 24


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTICS`` per non-null text. Ratios with a zero denominator are 0."""
    stats = _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    return np.column_stack([stats[name] for name in STATISTICS]).astype(np.float32)


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    lengths = np.diff(offsets)
    counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return {"bytes": lengths} | {
        name: counts[:, list(byte_values)].sum(axis=1) / np.maximum(lengths, 1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = tokenize_words(texts)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    row_indices, _, counts = count_per_row(words.rows, words.codes)
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, row_indices, counts)
    return {
        "words": words.per_row,
        "mean_word_bytes": _mean_per_token(words, words.rows, lengths),
        "short_word_share": _mean_per_token(
            words, words.rows, lengths <= _SHORT_WORD_BYTES
        ),
        "long_word_share": _mean_per_token(
            words, words.rows, lengths >= _LONG_WORD_BYTES
        ),
        "distinct_word_share": _mean_per_token(words, row_indices),
        "top_word_share": top_counts / np.maximum(words.per_row, 1),
        "repeated_trigram_share": _mean_per_token(
            words, _find_repeated_trigram_rows(words)
        ),
    }


def _find_repeated_trigram_rows(words: Tokens) -> np.ndarray:
    """Return the row index of each word trigram that already occurred in the same text."""
    codes = words.codes.astype(np.uint64)
    hashes = splitmix64(
        splitmix64(codes[:-2] << np.uint64(32) | codes[1:-1]) + codes[2:]
    )
    row_bits = np.uint64(len(words.per_row).bit_length())
    hash_bits = np.uint64(64) - row_bits
    keys = words.rows[2:].astype(np.uint64) << hash_bits | hashes >> row_bits
    keys = np.sort(keys[words.rows[:-2] == words.rows[2:]])
    return (keys[1:][keys[1:] == keys[:-1]] >> hash_bits).astype(np.int64)


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Tokens.of(pc.split_pattern(texts, "\n"))
    lengths = pc.binary_length(lines.vocabulary).to_numpy()
    trimmed = pc.ascii_rtrim(lines.vocabulary, " \t\r\"')")
    ends_sentence = sum(
        pc.ends_with(trimmed, ch).to_numpy(zero_copy_only=False) for ch in ".!?"
    )
    return {
        "lines": lines.per_row,
        "mean_line_bytes": _mean_per_token(lines, lines.rows, lengths[lines.codes]),
        "distinct_line_share": _mean_per_token(
            lines, count_per_row(lines.rows, lines.codes)[0]
        ),
        "closed_line_share": _mean_per_token(
            lines, lines.rows, ends_sentence[lines.codes]
        ),
    }


def _mean_per_token(
    tokens: Tokens, row_indices: np.ndarray, values: np.ndarray | None = None
) -> np.ndarray:
    """Sum ``values`` (1 each by default) per row and divide by the row's token count."""
    return np.bincount(row_indices, values, len(tokens.per_row)) / np.maximum(
        tokens.per_row, 1
    )
