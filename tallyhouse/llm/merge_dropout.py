"""BPE encoding with deterministic, hash-based merge dropout.

Implements SentencePiece's variant of Provilkov et al., "BPE-Dropout" (ACL 2020): the best-ranked
candidate is popped from a priority queue, leftmost first on ties, and either merged or skipped. A
merge enqueues the pairs that the new piece forms with its two neighbors. A word's n-th candidate is
skipped if the hash of the word's key and n falls below the dropout rate.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    split_ranges_by_size,
    splitmix64,
)
from tallyhouse.llm.piece_model import NO_MERGE, PieceModel

# Word-length bucket boundaries for vectorized merging. Longer words are merged one by one on a heap.
_WIDTHS = (0, 6, 10, 16, 32, 128)

# Queue entries bit-pack rank, position and merged piece, so the minimum is the next candidate.
_PIECE_BITS, _POSITION_BITS = 24, 8
_NO_ENTRY = np.iinfo(np.int64).max

# Bounds the memory used by the priority queues, even for a single very long text.
_BYTES_AT_ONCE = 3 << 20

_SPACE = ord(" ")
_PIECE_LISTS = pa.list_(pa.int32())


def encode_texts(
    model: PieceModel, texts: pa.Array, keys: np.ndarray, dropout: float
) -> pa.Array:
    """Encode each text as a list of piece ids, deterministically for a given text and key."""
    words, words_per_text = _split_words(texts)
    word_keys = splitmix64(
        np.repeat(keys, words_per_text) + concat_ranges(0, words_per_text)
    )
    chunk_ranges = split_ranges_by_size(
        pc.binary_length(words).to_numpy(), _BYTES_AT_ONCE
    )
    chunks = [
        _encode_words(model, words[start:stop], word_keys[start:stop], dropout)
        for start, stop in chunk_ranges
    ]
    pieces_by_word = pa.concat_arrays([pa.array([], _PIECE_LISTS), *chunks])
    text_offsets = pieces_by_word.offsets.to_numpy()[lengths_to_offsets(words_per_text)]
    return pa.ListArray.from_arrays(text_offsets, pieces_by_word.values)


def is_skipped(
    word_keys: np.ndarray, step: int | np.ndarray, dropout: float
) -> np.ndarray:
    """Return whether dropout skips the merge candidate popped at ``step`` for each word."""
    hashes = splitmix64(word_keys + np.asarray(step, np.uint64)) >> np.uint64(32)
    return hashes < np.uint64(dropout * 2**32)


def _encode_words(
    model: PieceModel, occurrences: pa.Array, word_keys: np.ndarray, dropout: float
) -> pa.Array:
    words = occurrences.dictionary_encode()
    codes = words.indices.to_numpy()
    symbols, offsets = model.spell(words.dictionary)
    lengths = np.diff(offsets)[codes]

    # Occurrences with the same result share one segmentation, indexed by ``segmentation_ids``.
    segmentations = []
    segmentation_ids = np.empty(len(codes), np.int64)
    for prev_width, width in pairwise(_WIDTHS):
        bucket_indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        distinct_codes, states = _renumber(codes[bucket_indices], len(words.dictionary))
        padded_words = _pad_words(symbols, offsets, distinct_codes, width, model.blank)
        bucket_segmentations, local_ids = _merge_vectorized(
            model, padded_words, states, word_keys[bucket_indices], dropout
        )
        segmentation_ids[bucket_indices] = local_ids + sum(map(len, segmentations))
        segmentations.append(bucket_segmentations)
    long_word_indices = np.flatnonzero(lengths > _WIDTHS[-1])
    segmentation_ids[long_word_indices] = np.arange(len(long_word_indices)) + sum(
        map(len, segmentations)
    )
    long_word_pieces = [
        _merge_single_word(
            model, symbols[offsets[code] : offsets[code + 1]], key, dropout
        )
        for code, key in zip(codes[long_word_indices], word_keys[long_word_indices])
    ]
    return pa.concat_arrays(
        [*segmentations, pa.array(long_word_pieces, _PIECE_LISTS)]
    ).take(segmentation_ids)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, including leading spaces, and the word count of each text.

    Pieces never cross word boundaries. A space is prepended to every non-empty text so that its
    first word is encoded like any other.
    """
    data, offsets = to_byte_buffer(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
    offsets = offsets + lengths_to_offsets(is_nonempty)
    is_space = data == _SPACE
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    return to_binary_array(data, starts), np.diff(starts.searchsorted(offsets))


def _renumber(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and inverse indices. Values must be below ``limit``."""
    is_present = np.zeros(limit, bool)
    is_present[values] = True
    return np.flatnonzero(is_present), (is_present.cumsum() - 1)[values]


def _pad_words(
    symbols: np.ndarray, offsets: np.ndarray, words: np.ndarray, width: int, pad_id: int
) -> np.ndarray:
    """Return one row of symbols per word, padded with at least one ``pad_id`` on each side."""
    lengths = offsets[words + 1] - offsets[words]
    rows = np.full((len(words), width + 2), pad_id, np.int32)
    rows[:, 1:-1][np.arange(width) < lengths[:, None]] = symbols[
        concat_ranges(offsets[words], lengths)
    ]
    return rows


def _merge_vectorized(
    model: PieceModel,
    padded_words: np.ndarray,
    states: np.ndarray,
    keys: np.ndarray,
    dropout: float,
) -> tuple[pa.Array, np.ndarray]:
    """Merge words in lockstep, returning the segmentations and each occurrence's index into them.

    A state is a partially merged word and its priority queue. Occurrences share a state until their
    dropout decisions diverge, so a common word needs only a few rows however often it occurs. Each
    piece is stored at its first position in ``piece_at_start`` and its last in ``piece_at_end``.
    """
    piece_at_start, piece_at_end = padded_words, padded_words
    queues = np.full(padded_words.shape, _NO_ENTRY)
    row, position = np.nonzero(padded_words[:, 1:] != model.blank)
    queues[row, position] = _pack_queue_entry(
        model, padded_words[row, position], padded_words[row, position + 1], position
    )
    active_indices = np.arange(len(states))
    segmentation_ids = np.empty(len(states), np.int64)
    finished_rows = []
    for step in count():
        best_entries = queues.min(axis=1)
        is_state_done = best_entries == _NO_ENTRY
        is_occurrence_done = is_state_done[states]
        output_indices = sum(map(len, finished_rows)) + is_state_done.cumsum() - 1
        segmentation_ids[active_indices[is_occurrence_done]] = output_indices[
            states[is_occurrence_done]
        ]
        finished_rows.append(piece_at_start[is_state_done])
        active_indices = active_indices[~is_occurrence_done]
        states = states[~is_occurrence_done]
        if not len(active_indices):
            break

        skip_flags = is_skipped(keys[active_indices], step, dropout)
        branches, states = _renumber(2 * states + skip_flags, 2 * len(best_entries))
        parents = branches >> 1
        piece_at_start, piece_at_end, queues = (
            table.take(parents, axis=0)
            for table in (piece_at_start, piece_at_end, queues)
        )
        start = best_entries[parents] >> _PIECE_BITS & (1 << _POSITION_BITS) - 1
        queues[np.arange(len(parents)), start] = _NO_ENTRY

        row = np.flatnonzero(branches & 1 == 0)
        start = start[row]
        piece = best_entries[parents[row]] & (1 << _PIECE_BITS) - 1
        middle = start + model.widths[piece_at_start[row, start]]
        stop = start + model.widths[piece]
        (
            piece_at_start[row, start],
            piece_at_start[row, middle],
            piece_at_end[row, stop - 1],
        ) = (piece, model.blank, piece)
        prev_piece = piece_at_end[row, start - 1]
        prev_start = start - model.widths[prev_piece]
        queues[row, middle] = _NO_ENTRY
        queues[row, prev_start] = _pack_queue_entry(
            model, prev_piece, piece, prev_start
        )
        queues[row, start] = _pack_queue_entry(
            model, piece, piece_at_start[row, stop], start
        )

    rows = np.concatenate(finished_rows)
    is_piece = rows != model.blank
    return (
        pa.ListArray.from_arrays(
            lengths_to_offsets(is_piece.sum(axis=1)), rows[is_piece]
        ),
        segmentation_ids,
    )


def _pack_queue_entry(
    model: PieceModel, left: np.ndarray, right: np.ndarray, position: np.ndarray
) -> np.ndarray:
    piece = model.merged(left, right)
    packed = (model.ranks[piece] << _POSITION_BITS | position) << _PIECE_BITS | piece
    return np.where(piece == NO_MERGE, _NO_ENTRY, packed)


def _merge_single_word(
    model: PieceModel, symbols: np.ndarray, key: np.uint64, dropout: float
) -> list[int]:
    """Merge one word of any length, using a heap-based equivalent of ``_merge_vectorized``."""
    piece_at_start = [model.blank, *symbols.tolist(), model.blank]
    piece_at_end = piece_at_start.copy()
    queue = []
    skip_flags = _iter_skip_flags(key, dropout)

    def push_candidate(start: int, middle: int) -> None:
        pair = piece_at_start[start], piece_at_start[middle]
        if (piece := model.merged_pair(*pair)) != NO_MERGE:
            heapq.heappush(queue, (model.ranks.item(piece), start, middle, pair, piece))

    for position in range(1, len(symbols)):
        push_candidate(position, position + 1)
    while queue:
        _, start, middle, pair, piece = heapq.heappop(queue)
        if (piece_at_start[start], piece_at_start[middle]) != pair or next(skip_flags):
            continue
        stop = start + model.widths.item(piece)
        piece_at_start[start], piece_at_start[middle], piece_at_end[stop - 1] = (
            piece,
            model.blank,
            piece,
        )
        push_candidate(start - model.widths.item(piece_at_end[start - 1]), start)
        push_candidate(start, stop)
    return [piece for piece in piece_at_start if piece != model.blank]


def _iter_skip_flags(key: np.uint64, dropout: float) -> Iterator[bool]:
    batch_size = 1024
    for start in count(0, batch_size):
        yield from is_skipped(
            key, np.arange(start, start + batch_size), dropout
        ).tolist()
