"""Banded local alignment of two word sequences."""

from collections.abc import Sequence

_MATCH, _PENALTY = 2, 1


def banded_alignment(
    template: Sequence, words: Sequence, diagonal: int, band: int
) -> list[tuple[int, int]]:
    """Return the (``template``, ``words``) index pairs of the matches in the best Smith-Waterman alignment.

    Template word ``i`` is compared only with words within ``band`` positions of ``words[i + diagonal]``, so the
    cost is O(template length * band width). The substitution, insertion and deletion penalty is half the match score.
    """
    # Each cell is (score, path), where path is a linked list of matches in reverse order.
    best = empty = (0, None)
    previous_row: dict[int, tuple] = {}
    for row, template_word in enumerate(template):
        current_row, left = {}, empty
        for column in range(
            max(0, row + diagonal - band), min(len(words), row + diagonal + band + 1)
        ):
            upper_left = previous_row.get(column - 1, empty)
            if words[column] == template_word:
                left = (upper_left[0] + _MATCH, (row, column, upper_left[1]))
                best = left if left[0] > best[0] else best
            else:
                score, path = max(
                    upper_left,
                    previous_row.get(column, empty),
                    left,
                    key=lambda cell: cell[0],
                )
                left = (score - _PENALTY, path) if score > _PENALTY else empty
            current_row[column] = left
        previous_row = current_row
    matches, path = [], best[1]
    while path:
        row, column, path = path
        matches.append((row, column))
    return matches[::-1]
