"""Bin-pack a pool of documents into context windows of several sizes, using only their lengths."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# How many of a tier's longest fitting pieces to search for one that avoids a split.
_MAX_CANDIDATES = 64


class Piece(NamedTuple):
    """A contiguous token span of one document. ``document`` is its index in the pool."""

    length: int
    document: int
    start: int


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield the size and pieces of each window. All windows but the last are exactly full.

    A document is routed to the smallest of the ascending ``tiers`` that fits it; a longer one is
    first chunked at the largest size. Tiers are packed from largest to smallest. A window starts
    with its tier's longest piece and is filled with long pieces that fit, from that tier and then
    from smaller ones. A piece is split only when nothing fits the remaining space.
    """
    pending = _PendingPieces(tiers)
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            pending.route(Piece(min(length - start, tiers[-1]), doc_index, start))
    for size, tier_pieces in reversed(list(zip(tiers, pending.by_tier))):
        while tier_pieces:
            window = [pending.take(tier_pieces, -1)]
            gap = size - window[0].length
            while gap and any(pending.by_tier):
                window.append(pending.take_fitting(gap) or pending.cut_to_fit(gap))
                gap -= window[-1].length
            yield tiers[bisect_left(tiers, size - gap)], window


class _PendingPieces:
    """Pieces not yet assigned to a window, grouped by tier and sorted by ascending length."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers = tiers
        self._lengths = Counter()
        self._offcut = None
        self.by_tier: list[list[Piece]] = [[] for _ in tiers]

    def route(self, piece: Piece) -> None:
        insort(self.by_tier[bisect_left(self._tiers, piece.length)], piece)
        self._lengths[piece.length] += 1

    def take(self, pieces: list[Piece], index: int) -> Piece:
        self._lengths[pieces[index].length] -= 1
        return pieces.pop(index)

    def take_fitting(self, gap: int) -> Piece | None:
        """Pop a long piece that fills the gap alone or with one more, else the longest fit."""
        for pieces in reversed(self.by_tier):
            if candidates := range(bisect_left(pieces, (gap + 1,)))[::-1][
                :_MAX_CANDIDATES
            ]:
                exact_fits = (
                    i for i in candidates if self._closes(pieces[i].length, gap)
                )
                return self.take(pieces, next(exact_fits, candidates[0]))
        return None

    def cut_to_fit(self, gap: int) -> Piece:
        """Split a prefix off the last split's remainder, or the smallest tier's longest piece.

        Reusing the remainder lets one split document fill as many gaps as possible.
        """
        tiers_with_remainder = (
            pieces for pieces in self.by_tier if self._offcut in pieces
        )
        if pieces := next(tiers_with_remainder, None):
            length, doc_index, start = self.take(pieces, pieces.index(self._offcut))
        else:
            length, doc_index, start = self.take(next(filter(None, self.by_tier)), -1)
        self._offcut = Piece(length - gap, doc_index, start + gap)
        self.route(self._offcut)
        return Piece(gap, doc_index, start)

    def _closes(self, length: int, gap: int) -> bool:
        return length == gap or self._lengths.get(gap - length, 0) > (2 * length == gap)
