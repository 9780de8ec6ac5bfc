"""Text spans reported by the PII and secret scans."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


class Span(NamedTuple):
    """The code point range ``[start, end)``. Only spans detected by a model have a ``score``."""

    kind: str
    start: int
    end: int
    score: float | None = None


def non_overlapping_spans(
    existing: Sequence[Span], candidates: Iterable[Span]
) -> Iterator[Span]:
    """Return the ``candidates`` that do not overlap any span in ``existing``."""
    sorted_spans = sorted(existing, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    max_ends = list(accumulate((span.end for span in sorted_spans), max, initial=0))
    return (
        span
        for span in candidates
        if max_ends[bisect_left(starts, span.end)] <= span.start
    )


class RunPattern:
    """Finds the same matches of ``[run]+suffix`` as ``re.finditer``, but in linear time.

    A plain search retries from every character of a run that fails to match, which is quadratic
    for long words or numbers. A match can only begin at the start of a run or at the end of the
    previous match.
    """

    def __init__(self, run: str, suffix: str) -> None:
        self._anywhere = re.compile(f"{run}+{suffix}")
        self._from_start = re.compile(f"{run}(?<!{run}{run}){run}*{suffix}")

    def finditer(self, text: str) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping matches."""
        end = 0
        while match := self._anywhere.match(text, end) or self._from_start.search(
            text, end
        ):
            yield match
            end = match.end()
