"""Weighted allocation of a total, subject to per-entry caps."""

from __future__ import annotations

import numpy as np


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the others by weight.

    Entries with zero weight get nothing. If the caps sum to less than ``total``, so do the shares.
    """
    shares = np.zeros(len(weights))
    below_cap = weights > 0
    while below_cap.any():
        remaining = total - shares[~below_cap].sum()
        shares[below_cap] = remaining * weights[below_cap] / weights[below_cap].sum()
        over_cap = below_cap & (shares > caps)
        if not over_cap.any():
            break
        shares[over_cap] = caps[over_cap]
        below_cap &= ~over_cap
    return shares


def allocate_sainte_lague(
    seats: int, votes: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate seats to the highest Sainte-Lague quotients, ``votes / (2 * allocated + 1)``.

    Ties go to the earlier entry. No entry exceeds its cap, and entries without votes get no seats.
    Uses bisection to find the lowest winning quotient instead of assigning one seat at a time.
    """
    caps = np.where(votes > 0, caps, 0).astype(np.int64)
    if seats >= caps.sum():
        return caps

    def allocate_at(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((votes / quotient + 1) / 2), caps).astype(np.int64)

    low = (votes / (2 * caps + 1))[caps > 0].min()
    high = 2.0 * votes.max()
    while low < (mid := (low + high) / 2) < high:
        if allocate_at(mid).sum() > seats:
            low = mid
        else:
            high = mid
    # Slightly under-allocate so the final seats, including ties, are decided by exact quotients.
    allocated = allocate_at(high * (1 + 1e-14))
    while (remaining := seats - allocated.sum()) > 0:
        next_quotients = np.where(allocated < caps, votes / (2 * allocated + 1), 0.0)
        allocated[
            np.flatnonzero(next_quotients == next_quotients.max())[:remaining]
        ] += 1
    return allocated
