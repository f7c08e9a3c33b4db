"""Myers' bit-parallel algorithm for approximate substring matching.

The deltas between adjacent rows of the edit-distance matrix are stored as bit vectors, one bit per pattern
character, so each column takes only a few word operations (G. Myers, Journal of the ACM 46(3), 1999).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between a non-empty `pattern` and any substring of `text`."""
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    distances = iter_edit_distances(
        map(char_masks.__getitem__, text), len(pattern), (1 << len(pattern)) - 1
    )
    return min(distances, default=len(pattern))


def iter_edit_distances(match_masks: Iterable, pattern_length, full_mask) -> Iterator:
    """Yield the minimum edit distance of a match ending at each position of a text.

    Accepts either Python integers, for a single pattern of any length, or uint64 arrays, to vectorize over
    many short patterns.

    Args:
        match_masks: For each text character, a bitmask of the pattern positions containing that character.
        pattern_length: Length of the pattern.
        full_mask: Bitmask with at least the lowest `pattern_length` bits set.
    """
    vert_pos = full_mask
    vert_neg = full_mask ^ full_mask
    distance = pattern_length
    last_bit = pattern_length - 1
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance
