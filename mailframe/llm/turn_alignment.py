"""Find the minimum-cost edit script that makes a conversation's roles alternate, using Wagner-Fischer alignment.

A conversation's shape has one letter per turn: u, a or s for the role's initial, or o for any other role; uppercase if
the turn is truncated; and x if it must be deleted. The targets are '', 'ua', 'uaua' and so on, and each non-empty
target may also be prefixed with 's'.

Each target is a suffix of all longer ones, so a single dynamic programming (DP) table, filled backward from the last
turn, aligns the turns to every length: cell (row, length) is the cost of transforming the turns from `row` onward into
the last `length` letters. Following Ukkonen, each row keeps only the band of cells that can still match the best cost
found so far. Targets tied for the minimum cost are backtraced, and the first edit script (audit) in ASCII order wins.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator

# Edit costs. Keeping a turn is free. A truncated turn incurs a penalty unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

OTHER_ROLE, MUST_GO = "o", "x"

# Ties between lengths widen the band for long conversations. Above this width, they are broken eagerly.
_MAX_BAND_WIDTH = 32

# Backpointers per row: the minimum length in its band, and the first edit of each cell from that length onward.
Edits = list[tuple[int, str]]


def cheapest_audit(shape: str, widest_band: int = _MAX_BAND_WIDTH) -> tuple[int, str]:
    """Return the minimum cost of repairing `shape` and the edit script, with one initial per edit.

    `widest_band` does not affect the result.
    """
    best_cost, candidates, backpointers = (
        _compute_deletion_upper_bound(shape),
        [],
        [(0, "")] * (len(shape) + 1),
    )
    min_remaining_cost = DELETE * sum(map(_is_invalid_turn, shape))
    cells = {length: (length * INSERT, "I") for length in range(3)}
    for row in reversed(range(len(shape) + 1)):
        backpointers[row] = _encode_backpointers(cells)
        # Within two insertions, the row's cheapest cell reaches a length that can be extended like any other cell.
        cost_limit = min(
            best_cost - min_remaining_cost, min(cells.values())[0] + 2 * INSERT
        )
        band = {
            length: cost for length, (cost, _) in cells.items() if cost <= cost_limit
        }
        if len(band) > widest_band:
            band = _prune_dominated_lengths(band, row, backpointers)
        for length, cost in _iter_complete_repairs(shape, row, band):
            if cost < best_cost:
                best_cost, candidates = cost, []
            if cost == best_cost:
                candidates.append((row, length))
        if not (row and band):
            break
        cells = _compute_previous_dp_row(band, shape[row - 1])
        min_remaining_cost -= DELETE * _is_invalid_turn(shape[row - 1])
    edit_scripts = (
        "K"[:row].rjust(row, "D") + "".join(_backtrace(backpointers, row, length))
        for row, length in candidates
    )
    return best_cost, min(edit_scripts)


def _is_invalid_turn(turn: str) -> bool:
    return turn == MUST_GO or turn.isupper()


def _compute_deletion_upper_bound(shape: str) -> int:
    """Return the initial upper bound: the cost of keeping valid user-assistant pairs and deleting all other turns."""
    return DELETE * (len(shape) - 2 * re.sub("[^ua]", "", shape).count("ua"))


def _compute_previous_dp_row(
    band: dict[int, int], turn: str
) -> dict[int, tuple[float, str]]:
    """Return (cost, first edit) by length after prepending `turn`. Ties go to the alphabetically first edit."""
    keep_cost = math.inf if turn == MUST_GO else TRUNCATED * turn.isupper()
    role_edits = [
        (keep_cost, "K") if turn.lower() == role else (keep_cost + REROLE, "R")
        for role in "ua"
    ]
    cells, unreachable = {}, (math.inf, "")
    for length in sorted({length + offset for length in band for offset in range(4)}):
        edit_cost, edit = role_edits[length % 2]
        cells[length] = min(
            (band.get(length, math.inf) + DELETE, "D"),
            (cells.get(length - 1, unreachable)[0] + INSERT, "I"),
            (band.get(length - 1, math.inf) + edit_cost, edit),
        )
    return cells


def _iter_complete_repairs(
    shape: str, row: int, band: dict[int, int]
) -> Iterator[tuple[int, int]]:
    """Yield (length, cost) for repairs completed in this row: at the first turn, or after a retained system turn."""
    if not row:
        yield from ((length, cost) for length, cost in band.items() if length % 2 == 0)
    elif shape[row - 1] in "sS":
        prefix_cost = DELETE * (row - 1) + TRUNCATED * shape[row - 1].isupper()
        yield from (
            (length, prefix_cost + cost)
            for length, cost in band.items()
            if length and length % 2 == 0
        )


def _encode_backpointers(cells: dict[int, tuple[float, str]]) -> tuple[int, str]:
    lengths = range(min(cells), max(cells) + 1)
    return lengths.start, "".join(
        [cells[length][1] if length in cells else " " for length in lengths]
    )


def _backtrace(backpointers: Edits, row: int, length: int) -> Iterator[str]:
    while length or row < len(backpointers) - 1:
        min_length, row_edits = backpointers[row]
        yield (edit := row_edits[length - min_length])
        row = row + (edit != "I")
        length = length - (edit != "D")


def _prune_dominated_lengths(
    band: dict[int, int], row: int, backpointers: Edits
) -> dict[int, int]:
    """Keep length 0, if present, and the cheapest length for each starting role, breaking ties by edit script.

    Lengths that start with the same role are extended identically, so the others cannot be optimal.
    """
    retained_lengths = {0} & band.keys()
    for parity in (0, 1):
        candidates = {
            length: itertools.chain([cost], _backtrace(backpointers, row, length))
            for length, cost in band.items()
            if length and length % 2 == parity
        }
        while len(candidates) > 1:
            sort_keys = {
                length: next(trace, "") for length, trace in candidates.items()
            }
            min_key = min(sort_keys.values())
            candidates = {
                length: trace
                for length, trace in candidates.items()
                if sort_keys[length] == min_key
            }
        retained_lengths |= candidates.keys()
    return {length: band[length] for length in retained_lengths}
