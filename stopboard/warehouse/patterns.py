"""Merge a route's partially observed journeys into stop patterns."""

from __future__ import annotations

from collections.abc import Sequence

# Maps each site ID, in stop order, to its offset in seconds from a common reference time.
Stops = dict[int, int]


def assemble(shapes: Sequence[Stops], counts: Sequence[int]) -> list[tuple[int, int]]:
    """Return each shape's 1-based pattern number and the seconds to add to align its times with that pattern.

    Each pattern is seeded with the longest unassigned shape (most frequent on ties) and extended by matching shapes.
    """
    unassigned = sorted(
        range(len(shapes)),
        key=lambda i: (-len(shapes[i]), -counts[i], list(shapes[i].items())),
    )
    assignments: dict[int, tuple[int, int]] = {}
    pattern_no = 0
    while unassigned:
        pattern_no, pattern, n_stops = pattern_no + 1, shapes[unassigned[0]], 0
        while len(pattern) > n_stops:
            n_stops = len(pattern)
            for index in unassigned:
                if _matches_pattern(shape := shapes[index], pattern):
                    lead_s = next(
                        pattern[site] - offset_s
                        for site, offset_s in shape.items()
                        if site in pattern
                    )
                    assignments[index] = (pattern_no, lead_s)
                    merged_stops = {
                        site: offset_s + lead_s for site, offset_s in shape.items()
                    } | pattern
                    pattern = dict(
                        sorted(merged_stops.items(), key=lambda stop: stop[::-1])
                    )
            unassigned = [index for index in unassigned if index not in assignments]
    return [assignments[index] for index in range(len(shapes))]


def _matches_pattern(shape: Stops, pattern: Stops) -> bool:
    """Return whether the two share stops in the same order, with extra stops in at most one of them at any position."""
    shared, detours = _align_stops(shape, pattern)
    shared_in_pattern, pattern_detours = _align_stops(pattern, shape)
    return (
        bool(shared) and shared == shared_in_pattern and not detours & pattern_detours
    )


def _align_stops(stops: Stops, other: Stops) -> tuple[list[int], set[int]]:
    """Return the sites shared with `other` and the positions of unmatched sites, as counts of preceding shared sites."""
    shared, detours = [], set()
    for site in stops:
        if site in other:
            shared.append(site)
        else:
            detours.add(len(shared))
    return shared, detours
