"""Scaled forward-backward algorithm for a hidden Markov model, vectorized across sequences.

Sequences are split into segments that are processed in lockstep, so a very long sequence needs no
more steps or memory than the others. The result is still exact: each segment's transfer matrix
propagates the forward and backward probabilities across segment boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_ranges_by_size,
)

SEGMENT_LENGTH = 1024
_SYMBOLS_AT_ONCE = 1 << 19
_SYMBOLS_IN_CACHE = 1 << 12
_STEPS_BETWEEN_SCALINGS = 8


class HmmParameters(NamedTuple):
    """HMM probabilities or expected counts.

    ``start`` is indexed by state, ``transition`` by (state, next state) and ``emission`` by
    (symbol, state).
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def log10_likelihoods(
    model: HmmParameters, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each concatenated sequence, marginalized over state paths."""
    segments = _build_segments(model, symbols, lengths)
    log_likelihoods = np.zeros(len(lengths))
    state_probs = _allocate_batch_buffer(model, symbols)
    for batch in _batch_segments(symbols, segments.starts, segments.lengths):
        segment_log_probs = np.zeros(len(batch.members))
        _forward(
            model,
            batch,
            segments.entering[batch.members],
            state_probs,
            segment_log_probs,
        )
        log_likelihoods += np.bincount(
            segments.sequences[batch.members], segment_log_probs, len(lengths)
        )
    return log_likelihoods


def add_expected_counts(
    counts: HmmParameters,
    model: HmmParameters,
    symbols: np.ndarray,
    lengths: np.ndarray,
) -> None:
    """Add expected start, transition and emission counts to ``counts`` (Baum-Welch E-step)."""
    start, transition, emission = counts
    segments = _build_segments(model, symbols, lengths)
    transition_transposed = model.transition.T.copy()
    state_probs = _allocate_batch_buffer(model, symbols)
    emissions_by_state = np.zeros(emission.shape[::-1])
    for batch in _batch_segments(symbols, segments.starts, segments.lengths):
        segment_ids = batch.members
        _forward(model, batch, segments.entering[segment_ids], state_probs)

        # Backward pass: convert filtered state probabilities to smoothed posteriors in place.
        is_continued = segments.is_continued[segment_ids]
        boundary_probs = state_probs[batch.last_rows[is_continued]]
        backward_probs = segments.following[segment_ids[is_continued]]
        backward_probs /= (
            boundary_probs * (backward_probs @ transition_transposed)
        ).sum(axis=1, keepdims=True)
        transition_weights = boundary_probs.T @ backward_probs
        state_probs[batch.last_rows[is_continued]] *= (
            backward_probs @ transition_transposed
        )
        for next_rows, rows in pairwise(reversed(batch.steps)):
            next_probs = state_probs[next_rows]
            current_probs = state_probs[rows.start : rows.start + len(next_probs)]
            smoothing_ratio = next_probs / (current_probs @ model.transition)
            transition_weights += current_probs.T @ smoothing_ratio
            current_probs *= smoothing_ratio @ transition_transposed

        start += state_probs[: len(segment_ids)][segments.is_first[segment_ids]].sum(
            axis=0
        )
        transition += transition_weights * model.transition
        for offset in range(0, len(batch.symbols), _SYMBOLS_IN_CACHE):
            observations = batch.symbols[offset : offset + _SYMBOLS_IN_CACHE]
            for symbol_counts, weights in zip(
                emissions_by_state, state_probs[offset : offset + len(observations)].T
            ):
                np.add.at(symbol_counts, observations, weights)
    emission += emissions_by_state.T


def reestimate(counts: HmmParameters, emission_prior: np.ndarray) -> HmmParameters:
    """Run the Baum-Welch M-step, adding pseudo-counts to avoid zero probabilities."""
    start = counts.start + 1
    transition = counts.transition + 1
    emission = counts.emission + emission_prior[:, None]
    return HmmParameters(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


class _Segments(NamedTuple):
    """Per-segment metadata and boundary probabilities.

    ``entering`` is the state distribution at a segment's first symbol, given all earlier symbols.
    ``following`` is proportional to the likelihood of all later symbols, given the next state.
    """

    sequences: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    is_first: np.ndarray
    is_continued: np.ndarray
    entering: np.ndarray
    following: np.ndarray


class _SegmentBatch(NamedTuple):
    """Segments sorted longest first, with symbols in time-major order and a row slice per step."""

    members: np.ndarray
    symbols: np.ndarray
    steps: list[slice]
    last_rows: np.ndarray


def _build_segments(
    model: HmmParameters, symbols: np.ndarray, lengths: np.ndarray
) -> _Segments:
    segment_counts = -(-lengths // SEGMENT_LENGTH)
    sequence_ids = np.repeat(np.arange(len(lengths)), segment_counts)
    offsets = concat_ranges(0, segment_counts) * SEGMENT_LENGTH
    remaining = lengths[sequence_ids] - offsets
    starts = lengths_to_offsets(lengths)[sequence_ids] + offsets
    sizes = np.minimum(remaining, SEGMENT_LENGTH)
    is_first = offsets == 0
    is_continued = remaining > SEGMENT_LENGTH

    linked_ids = np.flatnonzero(is_continued | ~is_first)
    transfer_matrices = {}
    for batch in _batch_segments(symbols, starts[linked_ids], sizes[linked_ids]):
        transfer_matrices.update(
            zip(
                linked_ids[batch.members].tolist(),
                _compute_transfer_matrices(model, batch),
            )
        )
    initial_probs = np.tile(model.start, (len(starts), 1))
    backward_probs = np.ones_like(initial_probs)
    continued_ids = np.flatnonzero(is_continued).tolist()
    for segment_id in continued_ids:
        propagated = initial_probs[segment_id] @ transfer_matrices[segment_id]
        initial_probs[segment_id + 1] = propagated / propagated.sum()
    for segment_id in reversed(continued_ids):
        propagated = transfer_matrices[segment_id + 1] @ backward_probs[segment_id + 1]
        backward_probs[segment_id] = propagated / propagated.sum()
    return _Segments(
        sequence_ids,
        starts,
        sizes,
        is_first,
        is_continued,
        initial_probs,
        backward_probs,
    )


def _batch_segments(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[_SegmentBatch]:
    order = np.argsort(-lengths, kind="stable")
    for start, stop in split_ranges_by_size(lengths[order], _SYMBOLS_AT_ONCE):
        segment_ids = order[start:stop]
        steps = np.arange(lengths[segment_ids[0]])
        active_counts = np.searchsorted(-lengths[segment_ids], -steps)
        symbol_indices = starts[segment_ids][
            concat_ranges(0, active_counts)
        ] + np.repeat(steps, active_counts)
        offsets = lengths_to_offsets(active_counts)
        yield _SegmentBatch(
            segment_ids,
            symbols.take(symbol_indices).astype(np.intp),
            [slice(*bounds) for bounds in pairwise(offsets.tolist())],
            offsets[lengths[segment_ids] - 1] + np.arange(len(segment_ids)),
        )


def _compute_transfer_matrices(
    model: HmmParameters, batch: _SegmentBatch
) -> np.ndarray:
    """Return the product of diag(emission) @ transition over each segment's steps, up to scale."""
    # Axes are (first state, segment, last state), so operations run on long contiguous arrays.
    products = np.repeat(np.eye(len(model.start))[:, None], len(batch.members), axis=1)
    for step, rows in enumerate(batch.steps):
        emissions = model.emission.take(batch.symbols[rows], axis=0)
        active_products = products[:, : len(emissions)]
        if step % _STEPS_BETWEEN_SCALINGS == 0:
            emissions /= active_products.sum(axis=0).sum(axis=1, keepdims=True)
        np.matmul(active_products * emissions, model.transition, out=active_products)
    return products.swapaxes(0, 1)


def _allocate_batch_buffer(model: HmmParameters, symbols: np.ndarray) -> np.ndarray:
    """Allocate one buffer for all batches, as reallocating would cost more than the computation."""
    return np.empty(
        (min(len(symbols), _SYMBOLS_AT_ONCE + SEGMENT_LENGTH), len(model.start))
    )


def _forward(
    model: HmmParameters,
    batch: _SegmentBatch,
    initial_probs: np.ndarray,
    state_probs: np.ndarray,
    segment_log_probs: np.ndarray | None = None,
) -> None:
    """Run the forward pass, writing each symbol's filtered state distribution to ``state_probs``.

    Each step's scaling factor is the conditional probability of its symbol. The log10 of each
    factor is added to ``segment_log_probs``, if provided.
    """
    predicted_probs = initial_probs
    ones = np.ones_like(model.transition)
    for rows in batch.steps:
        joint_probs = model.emission.take(batch.symbols[rows], axis=0)
        joint_probs *= predicted_probs[: len(joint_probs)]
        scales = joint_probs @ ones
        predicted_probs = (
            np.divide(joint_probs, scales, out=state_probs[rows]) @ model.transition
        )
        if segment_log_probs is not None:
            segment_log_probs[: len(scales)] += np.log10(scales[:, 0])
