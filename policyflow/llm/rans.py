"""Static range asymmetric numeral system for blocks of token ids.

One frequency table serves all blocks. A block is coded by many interleaved
states: state ``i`` takes the ids ``i``, ``i + lanes``, ``i + 2 * lanes``, ...,
so numpy advances all of them in one step. Every few steps the states are kept
as a checkpoint, from which decoding can start in the middle of a block, and a
checksum guards the whole.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"RNS1"
HEADER = struct.Struct("<4sQIII")  # magic, ids, lanes, steps between checkpoints, checkpoints
SCALE_BITS = 20
LOWEST = 1 << 31  # states stay in [2^31, 2^63) and move 32 bits at a time
LANES = 1024
CHECKPOINT_STEPS = 256


class FrequencyTable:
    """Id counts scaled to a sum of 2^20, at least 1 for each id that occurs."""

    def __init__(self, counts: np.ndarray):
        used = np.flatnonzero(counts)
        if used.size > 1 << (SCALE_BITS - 1):
            raise ValueError(f"{used.size} different ids are too many for one table")
        share = counts[used] / max(1, counts.sum())
        scaled = 1 + np.floor(share * ((1 << SCALE_BITS) - used.size)).astype(np.int64)
        if used.size:
            scaled[np.argmax(scaled)] += (1 << SCALE_BITS) - scaled.sum()
        self.size = np.zeros(len(counts), np.uint64)
        self.size[used] = scaled
        self.start = np.cumsum(self.size, dtype=np.uint64) - self.size
        self.id_at = np.repeat(used, scaled).astype(np.uint32)


def encode_block(ids: np.ndarray, table: FrequencyTable, lanes: int = LANES, every: int = CHECKPOINT_STEPS) -> bytes:
    """The ids as bytes that :func:`decode_block` reads with the same table."""
    steps = -(-len(ids) // lanes)
    state = np.full(lanes, LOWEST, np.uint64)
    words, kept = [], []
    for step in reversed(range(steps)):
        part = ids[step * lanes : (step + 1) * lanes]
        now, size = state[: len(part)], table.size[part]
        full = now >= size << np.uint64(63 - SCALE_BITS)
        words.append(now[full].astype("<u4"))
        now[full] >>= np.uint64(32)
        high, low = np.divmod(now, size)
        now[:] = (high << np.uint64(SCALE_BITS)) + low + table.start[part]
        if step % every == 0:
            kept.append((len(words), state.copy()))
    sizes = np.cumsum([0] + [len(w) for w in reversed(words)])
    # Words are read forwards, so a checkpoint's place is what the steps before it hold.
    places = np.array([sizes[steps - done] for done, _ in reversed(kept)], "<u8")
    states = b"".join(s.astype("<u8").tobytes() for _, s in reversed(kept))
    body = places.tobytes() + states + b"".join(w.tobytes() for w in reversed(words))
    head = HEADER.pack(MAGIC, len(ids), lanes, every, len(kept))
    return head + body + struct.pack("<I", zlib.crc32(head + body))


def decode_block(block: bytes, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from checkpoint ``first`` up to checkpoint ``last`` (default: the end)."""
    magic, total, lanes, every, kept = HEADER.unpack_from(block)
    if magic != MAGIC or zlib.crc32(memoryview(block)[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("damaged token block")
    if first >= kept:
        return np.zeros(0, np.uint32)
    at = HEADER.size
    place = int(np.frombuffer(block, "<u8", kept, at)[first])
    at += 8 * kept
    state = np.frombuffer(block, "<u8", lanes, at + 8 * lanes * first).astype(np.uint64)
    at += 8 * lanes * kept
    words = np.frombuffer(block, "<u4", (len(block) - 4 - at) // 4, at)
    begin, end = first * every * lanes, total if last is None else min(total, last * every * lanes)
    ids = np.empty(end - begin, np.uint32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for done in range(0, len(ids), lanes):
        now = state[: min(lanes, len(ids) - done)]
        slot = now & mask
        found = table.id_at[slot]
        ids[done : done + len(now)] = found
        now[:] = table.size[found] * (now >> np.uint64(SCALE_BITS)) + slot - table.start[found]
        low = np.flatnonzero(now < LOWEST)
        now[low] = (now[low] << np.uint64(32)) | words[place : place + len(low)]
        place += len(low)
    return ids
