"""An adaptive context-mixing range coder for one block of token ids.

A block is split into equal-length lanes. Each lane has its own range coder and all lanes share one
model, so each step encodes one id per lane with a few vectorized operations. The model is reset for
every block, so blocks can be decoded independently.

Block layout (little-endian): the CRC-32 of the remaining bytes; a header with the id count, lane
count, compressed table size and CRC-32 of the ids; the zlib-compressed tables (word count per lane,
then the delta-encoded distinct ids); and the 32-bit words of each lane, in lane order.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

from stockwright.llm.texts import lengths_to_offsets

# Avoid a power of two: that stride would map all steps of a lane to the same cache lines.
MAX_LANES = 8000
MIN_LANE_LENGTH = 256

_HEADER_FORMAT = "<4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_WORD_BITS = 32
_FULL_RANGE = 1 << 62
_LOW_RANGE = _FULL_RANGE >> _WORD_BITS


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _MixingModel:
    """A linear mixture of three next-symbol predictors, using integer arithmetic.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict the dominant
    successor of the last one or two symbols, with a confidence from 0 to 3. Each is weighted by its
    observed odds of being correct in the same state (both confidences and whether they agree).
    """

    ORDER_0_MASS = 1 << 17
    ORDER_2_SLOTS = 1 << 18
    MAX_ODDS = 63
    STEPS_PER_REFRESH = 32

    def __init__(self, n_symbols: int, n_lanes: int):
        self.counts = np.ones(n_symbols, np.int64)
        # Packed as 4 * predicted symbol + confidence. Order-1 entries come first, then order-2.
        self.entries = np.zeros(n_symbols + self.ORDER_2_SLOTS, np.int32)
        self.slots = np.repeat([[0], [n_symbols]], n_lanes, axis=1)
        # Hit counts per state: neither order, order 1 only, order 2 only, both.
        self.outcomes = np.tile([8, 1, 1, 0], 32)
        self.uncounted: list[tuple] = []
        self.n_steps = 0
        self._refresh()

    def predict(self) -> np.ndarray:
        """Compute each lane's next-symbol distribution and return its total mass."""
        self.current = _gather(self.entries, self.slots)
        self.guesses, self.confidences = (
            self.current >> 2,
            self.current.astype(np.int8) & 3,
        )
        orders_agree = (self.guesses[0] == self.guesses[1]).view(np.int8)
        self.states = self.confidences[0] * 8 + self.confidences[1] * 2 + orders_agree
        self.weights = _gather(self.odds, self.states)
        return self.weights[0] + self.weights[1] + self.starts[-1]

    def intervals(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative mass below each lane's symbol and the mass of that symbol."""
        self.hits, self.indexes = self.guesses == symbols, symbols.astype(np.intp)
        mass_below = self.weights * (self.guesses < symbols)
        hit_mass = self.weights * self.hits
        start = _gather(self.starts, self.indexes) + mass_below[0] + mass_below[1]
        return start, _gather(self.masses, self.indexes) + hit_mass[0] + hit_mass[1]

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Look up each point's symbol in the order-0 table, after removing higher-order mass."""
        if self.symbol_of is None:
            self.symbol_of = np.repeat(
                np.arange(len(self.masses), dtype=np.int32), self.masses
            )
        second_is_lower = self.guesses[1] < self.guesses[0]
        extra_mass = points - _gather(self.starts, self.guesses)
        extra_mass[0] -= self.weights[1] * second_is_lower
        extra_mass[1] -= self.weights[0] * ~second_is_lower
        np.minimum(extra_mass, self.weights, out=extra_mass)
        np.maximum(extra_mass, np.zeros_like(extra_mass), out=extra_mass)
        return _gather(self.symbol_of, points - extra_mass[0] - extra_mass[1])

    def update(self, symbols: np.ndarray) -> None:
        """Update the model with the symbols last passed to :meth:`intervals`.

        A hit increments the confidence. A miss decrements it, or replaces the prediction at zero.
        """
        hits, misses = self.hits.view(np.int8), ~self.hits
        entries = self.current
        entries += (self.hits & (self.confidences < 3)).view(np.int8) - misses.view(
            np.int8
        )
        entries += (symbols * 4 - entries) * (misses & (self.confidences == 0))
        # If several lanes share a context, the last write wins.
        self.entries[self.slots.ravel()] = entries.ravel()
        context_hash = (self.slots[0] * 40503 + self.indexes) & (self.ORDER_2_SLOTS - 1)
        self.slots[0] = self.indexes
        np.add(context_hash, len(self.counts), out=self.slots[1])
        self.uncounted.append((self.indexes, self.states * 4 + hits[0] + hits[1] * 2))
        self.n_steps += 1
        if self.n_steps.bit_count() == 1 or self.n_steps % self.STEPS_PER_REFRESH == 0:
            self._refresh()

    def _refresh(self) -> None:
        for totals, pending in zip([self.counts, self.outcomes], zip(*self.uncounted)):
            totals += np.bincount(np.concatenate(pending), minlength=len(totals))
        self.masses = (1 + self.counts * self.ORDER_0_MASS // self.counts.sum()).astype(
            np.int32
        )
        self.starts = lengths_to_offsets(self.masses).astype(np.int32)
        neither, order1_only, order2_only, both = self.outcomes.reshape(-1, 4).T
        odds = (
            np.stack([order1_only, order2_only + both]) * self.ORDER_0_MASS // neither
        )
        self.odds = np.minimum(odds, self.MAX_ODDS * self.ORDER_0_MASS).astype(np.int32)
        self.uncounted, self.symbol_of = [], None


def _gather(table: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    # The indexes are in range, and clipping is three times as fast as bounds checking.
    return table.take(indexes, axis=-1, mode="clip")


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose, copying in blocks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 64):
        result[:, start : start + 64] = matrix[start : start + 64].T
    return result


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of ids. Memory use scales with its length and the largest id."""
    is_present = np.zeros(ids.max() + 1, bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present)
    n_lanes = min(max(len(ids) // MIN_LANE_LENGTH, 1), MAX_LANES)
    ids_by_step = _blocked_transpose(
        np.pad(ids, (0, -len(ids) % n_lanes), "edge").reshape(n_lanes, -1)
    )
    id_to_symbol = np.cumsum(is_present, dtype=np.int32) - 1
    steps = (_gather(id_to_symbol, step) for step in ids_by_step)
    words, words_per_lane = _encode_lanes(steps, *ids_by_step.shape, len(alphabet))
    tables = zlib.compress(
        np.concatenate([words_per_lane, np.diff(alphabet, prepend=0)]).astype("<u4")
    )
    checksum = zlib.crc32(np.ascontiguousarray(ids, "<u4"))
    header = struct.pack(_HEADER_FORMAT, len(ids), n_lanes, len(tables), checksum)
    body = header + tables + words.tobytes()
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block, verifying the checksum of its bytes before and of its ids afterwards."""
    body = memoryview(block)[4:]
    if len(body) < _HEADER_BYTES or zlib.crc32(body) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlockError("A token block does not match its checksum")
    n_ids, n_lanes, table_bytes, checksum = struct.unpack_from(_HEADER_FORMAT, body)
    tables = np.frombuffer(zlib.decompress(body[_HEADER_BYTES:][:table_bytes]), "<u4")
    words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + table_bytes).copy()
    alphabet = np.cumsum(tables[n_lanes:]).astype("<u4")
    ids_by_step = np.empty((-(-n_ids // n_lanes), n_lanes), "<u4")
    for step, symbols in zip(
        ids_by_step, _decode_lanes(words, tables[:n_lanes], len(alphabet))
    ):
        step[:] = _gather(alphabet, symbols)
    ids = _blocked_transpose(ids_by_step).ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum")
    return ids


def _encode_lanes(
    steps: Iterator[np.ndarray], n_steps: int, n_lanes: int, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-encode all lanes step by step. Words may overflow; carries are propagated last."""
    model = _MixingModel(n_symbols, n_lanes)
    words = np.zeros((n_steps + 2) * n_lanes, np.int64)
    position = np.arange(n_lanes) + n_lanes
    low = np.zeros(n_lanes, np.int64)
    span = np.full(n_lanes, _FULL_RANGE)
    for symbols in steps:
        unit = _unit_width(span, model.predict())
        start, mass = model.intervals(symbols)
        low += unit * start
        span = unit * mass
        renorm_lanes = np.flatnonzero(span < _LOW_RANGE)
        offsets = _gather(position, renorm_lanes)
        words[offsets], low[renorm_lanes] = _gather(low, renorm_lanes), 0
        position[renorm_lanes], span[renorm_lanes] = (
            offsets + n_lanes,
            _gather(span, renorm_lanes) << _WORD_BITS,
        )
        model.update(symbols)
    words[position] = low
    n_words = position // n_lanes + 1
    words = words.reshape(-1, n_lanes)[: n_words.max()]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> _WORD_BITS
    return (
        _blocked_transpose(words.astype("<u4"))[
            np.arange(len(words)) < n_words[:, None]
        ],
        n_words,
    )


def _decode_lanes(
    words: np.ndarray, words_per_lane: np.ndarray, n_symbols: int
) -> Iterator[np.ndarray]:
    """Yield the decoded symbols of each step indefinitely; the caller decides when to stop."""
    model = _MixingModel(n_symbols, len(words_per_lane))
    position = lengths_to_offsets(words_per_lane)[:-1] + 2
    code = words[position - 2].astype(np.int64) << _WORD_BITS | words[position - 1]
    span = np.full(len(code), _FULL_RANGE)
    while True:
        unit = _unit_width(span, model.predict())
        # Round the float quotient to the nearest integer, then correct it with exact arithmetic.
        points = (code / unit + 0.5).astype(np.int32)
        symbols = model.symbols_at(points - (points * unit > code))
        start, mass = model.intervals(symbols)
        code -= unit * start
        span = unit * mass
        renorm_lanes = np.flatnonzero(span < _LOW_RANGE)
        offsets = _gather(position, renorm_lanes)
        code[renorm_lanes] = _gather(code, renorm_lanes) << _WORD_BITS | _gather(
            words, offsets
        )
        position[renorm_lanes], span[renorm_lanes] = (
            offsets + 1,
            _gather(span, renorm_lanes) << _WORD_BITS,
        )
        model.update(symbols)
        yield symbols


def _unit_width(span: np.ndarray, total_mass: np.ndarray) -> np.ndarray:
    """Return the width per unit of mass. Float division is much faster; + 1 covers its rounding."""
    return (span / (total_mass + 1)).astype(np.int64)
