"""An adaptive range coder for blocks of token ids.

An id is predicted from the ids before it: order 2 and order 1 name the id that
followed the same two ids, or the same one, when they last occurred, and order 0
has the frequencies of all ids so far.  The predictions are mixed by how often
pairs of them with as much confidence were right, and the mix drives a range coder.

A block starts from nothing and is coded in many lanes: lane by lane, stretches
of the block lie side by side and advance together, one id at a time, so that
numpy does each step for all of them.  The lanes share what they have learned.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
# Ids that a lane holds at least, while there are few of them.
LANE_IDS = 128
# Order 0 shares 2 ** 22 among all ids; the mix splits 2 ** 10 among the orders.
FREQUENCY_BITS, MIX_BITS = 22, 10
PAIR_BITS = 16
WORD_BITS, ALL_BITS, ONE = np.uint64(16), np.uint64(FREQUENCY_BITS + MIX_BITS), np.uint64(1)
SETTLED = np.uint64(1 << 48)
LEAST_RANGE = np.uint64(1 << 40)
HEADER = struct.Struct("<IIIII")

# A named id is kept above four bits: two for the confidence in it by order 2, then two for that by order 1.
# With a bit for each order that was right, these bits of both make a case from 0 to 63.
ID_BITS, RIGHT2, RIGHT1 = 4, 16, 32
CASES = np.arange(64)


def _confidence_steps(shift: int, right: int) -> np.ndarray:
    """For each case, what an order's confidence changes by."""
    sure = CASES >> shift & 3
    return np.where(CASES & right, sure < 3, -(sure > 0).astype(np.int64)) << shift


STEPS2, STEPS1 = _confidence_steps(2, RIGHT2), _confidence_steps(0, RIGHT1)


class Predictor:
    """What both sides know before each step."""

    def __init__(self, vocabulary: int):
        self.n = vocabulary
        self.counts = np.zeros(vocabulary, np.int64)
        self.single = np.zeros(vocabulary, np.int64)  # the last follower of an id, and the confidence in it
        self.pair = np.zeros(1 << PAIR_BITS, np.int64)
        self.cases = np.full(64, 1.0)  # how often each case occurred
        self.steps, self.seen = 0, []
        self.each = np.arange(vocabulary + 1)
        self.free = (1 << FREQUENCY_BITS) - vocabulary
        self.even = self.each * self.free // vocabulary
        self._refresh()

    def _refresh(self) -> None:
        learned = self.even
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.n)
            self.seen = []
            learned = np.concatenate([[0], np.cumsum(self.counts)])
            learned = learned * self.free // learned[-1]
        # A share of the frequencies stays even, for ids that have not occurred yet.
        self.below = (self.each + (learned * 63 + self.even) // 64).astype(np.uint64)
        self.frequency = np.diff(self.below)

    def predict(self, before: np.ndarray, last: np.ndarray) -> None:
        """Find the ids that order 2 and order 1 name, and share the range among the orders."""
        self.last, self.hash = last, ((before * 0x9E3779B1 + last * 0x85EBCA6B) >> 7) & ((1 << PAIR_BITS) - 1)
        self.two, self.one = self.pair.take(self.hash), self.single.take(last)
        self.sure = (self.two | self.one) & 15
        self.named2, self.named1 = self.two >> ID_BITS, self.one >> ID_BITS
        neither, only2, only1, both = self.cases.reshape(4, 16)
        scale, every = 1 << MIX_BITS, neither + only2 + only1 + both
        share2 = np.minimum(np.maximum(((only2 + both) / every * scale).astype(np.int64), 1), scale - 3)
        share1 = np.minimum(np.maximum((only1 / every * scale).astype(np.int64), 1), scale - 1 - share2)
        self.end2 = (share2 << FREQUENCY_BITS).astype(np.uint64)
        self.end1 = (share2 + share1 << FREQUENCY_BITS).astype(np.uint64)
        self.rest = (scale - share2 - share1).astype(np.uint64)
        # By case: where its part of the range starts, how long it is, and what it gives to each unit of order 0.
        none = np.zeros(16, np.uint64)
        self.start = np.concatenate([self.end1, none, self.end2, none])
        self.size = np.concatenate([none, self.end2, self.end1 - self.end2, self.end2])
        self.unit = np.concatenate([self.rest, none, none, none])

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids in whose parts of the range the values lie."""
        end1 = self.end1.take(self.sure)
        ids = np.where(value < self.end2.take(self.sure), self.named2, self.named1)
        rest = np.flatnonzero(value >= end1)
        ids[rest] = np.searchsorted(self.below, (value[rest] - end1[rest]) // self.rest.take(self.sure[rest]), "right") - 1
        return ids

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take in the next ids; returns where their parts of the range start and how long they are."""
        case = self.sure + (self.named2 == ids) * RIGHT2 + (self.named1 == ids) * RIGHT1
        unit = self.unit.take(case)
        part = self.start.take(case) + self.below.take(ids) * unit, self.size.take(case) + self.frequency.take(ids) * unit
        self.cases += np.bincount(case, minlength=64)
        fresh = ids << ID_BITS
        # An id that nobody was sure of gives way to the one that came.
        self.pair[self.hash] = np.where(case & (RIGHT2 | 12), self.two + STEPS2.take(case), fresh)
        self.single[self.last] = np.where(case & (RIGHT1 | 3), self.one + STEPS1.take(case), fresh)
        self.seen.append(ids)
        self.steps += 1
        if self.steps % 16 == 0 or self.steps in (1, 2, 4, 8):
            self._refresh()
        return part


def _lanes(n: int) -> tuple[int, int]:
    """How many lanes a block of ``n`` ids has, and how many ids each holds."""
    lanes = max(1, min(LANES, n // LANE_IDS))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """A block of ids as bytes: a header with a checksum, the lanes' lengths, and their words."""
    n = len(ids)
    if n == 0:
        return HEADER.pack(0, 0, 0, 0, 0)
    lanes, steps = _lanes(n)
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = table.reshape(lanes, steps).T.copy()
    model = Predictor(int(ids.max()) + 1)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    out_lane, out_word = [], []
    before = last = np.zeros(lanes, np.int64)
    for now in table:
        model.predict(before, last)
        start, size = model.learn(now)
        width >>= ALL_BITS
        low += width * start
        width *= size
        moving = None
        while len(moving := _unsettled(low, width, moving)):
            words = low[moving]
            out_lane.append(moving)
            out_word.append((words >> np.uint64(48)).astype("<u2"))
            low[moving] = words << WORD_BITS
            width[moving] <<= WORD_BITS
        before, last = last, now
    for shift in (48, 32, 16, 0):
        out_lane.append(np.arange(lanes))
        out_word.append((low >> np.uint64(shift)).astype("<u2"))
    lane = np.concatenate(out_lane)
    words = np.concatenate(out_word)[np.argsort(lane.astype(np.uint16), kind="stable")]
    body = np.bincount(lane, minlength=lanes).astype("<u4").tobytes() + words.tobytes()
    return HEADER.pack(n, lanes, steps, model.n, zlib.crc32(ids.astype("<u4").tobytes())) + body


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if they do not match its checksum."""
    n, lanes, steps, vocabulary, checksum = HEADER.unpack_from(data)
    if n == 0:
        return np.zeros(0, np.int64)
    lengths = np.frombuffer(data, "<u4", lanes, HEADER.size).astype(np.int64)
    # A damaged lane may read on behind its end.
    words = np.concatenate([np.frombuffer(data, "<u2", offset=HEADER.size + 4 * lanes), np.zeros(4 * steps + 4, np.uint16)]).astype(np.uint64)
    at = np.cumsum(lengths) - lengths
    model = Predictor(vocabulary)
    low, width, code = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64), np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = (code << WORD_BITS) | words[at]
        at += 1
    table = np.empty((steps, lanes), np.int64)
    before = last = np.zeros(lanes, np.int64)
    most = np.uint64((1 << (FREQUENCY_BITS + MIX_BITS)) - 1)
    for step in range(steps):
        model.predict(before, last)
        width >>= ALL_BITS
        now = table[step] = model.find(np.minimum((code - low) // width, most))
        start, size = model.learn(now)
        low += width * start
        width *= size
        moving = None
        while len(moving := _unsettled(low, width, moving)):
            low[moving] <<= WORD_BITS
            width[moving] <<= WORD_BITS
            place = at[moving]
            code[moving] = (code[moving] << WORD_BITS) | words.take(place, mode="clip")
            at[moving] = place + 1
        before, last = last, now
    ids = table.T.ravel()[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block of token ids does not match its checksum")
    return ids


def _unsettled(low: np.ndarray, width: np.ndarray, lanes: np.ndarray | None) -> np.ndarray:
    """Those of the lanes (None: all) whose first word cannot change any more.

    A range that has become narrow while its first word is still open is cut off
    at the next boundary, which settles the word.
    """
    a, w = (low, width) if lanes is None else (low[lanes], width[lanes])
    settled = (a ^ (a + (w - ONE))) < SETTLED
    narrow = (w < LEAST_RANGE) & ~settled
    moving = np.flatnonzero(settled | narrow)
    if narrow.any():
        cut = np.flatnonzero(narrow)
        width[cut if lanes is None else lanes[cut]] = (np.uint64(0) - a[cut]) & (LEAST_RANGE - ONE)
    return moving if lanes is None else lanes[moving]
