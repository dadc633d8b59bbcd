"""Find high-scoring segments of a sequence and estimate their statistical significance.

See Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences" (1999),
and Karlin and Altschul, "Applications and statistics for multiple high-scoring segments in
molecular sequences" (1993).
"""

import math
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple


class Segment(NamedTuple):
    """A range of positions from ``first`` to ``last`` inclusive, with its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before (``low``) and after (``high``) it.

    ``lower`` is the index of the nearest preceding candidate with a smaller ``low``, or -1.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(
    peaks: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Return all maximal scoring segments in order, using the Ruzzo-Tompa algorithm.

    ``peaks`` holds ``(position, score)`` pairs with positive scores, sorted by position. All other
    positions have the non-positive ``background`` score. Runs in time linear in the number of peaks.
    """
    candidates: list[_Candidate] = []
    prev_position, high = -1, 0.0
    for position, score in peaks:
        first = position
        low = high + background * (position - prev_position - 1)
        prev_position, high = position, low + score
        lower_index = len(candidates) - 1
        while lower_index >= 0:
            candidate = candidates[lower_index]
            if candidate.low < low:
                if candidate.high >= high:
                    break
                first, low = candidate.first, candidate.low
                del candidates[lower_index:]
            lower_index = candidate.lower
        candidates.append(_Candidate(first, position, low, high, lower_index))
    return [Segment(c.first, c.last, c.high - c.low) for c in candidates]


def combined_significance(normalised_scores: Iterable[float]) -> float:
    """Return the negative log p-value of the top segments' combined score.

    A normalised score is the negative log of the expected number of segments scoring at least as
    high (the E-value). Returns 0 if there are no segments or none scores above chance.
    """
    max_significance = 0.0
    positive_scores = sorted(
        (score for score in normalised_scores if score > 0), reverse=True
    )
    for count, total in enumerate(accumulate(positive_scores), start=1):
        # Tail approximation for the sum of the top scores, valid only well above its mean.
        if count == 1 or total > count * count:
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            max_significance = max(
                max_significance, total - (count - 1) * math.log(total) + log_factorials
            )
    return max_significance
