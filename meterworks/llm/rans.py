"""Compact blocks of token ids: a range asymmetric numeral system with static frequencies.

A block is coded by many interleaved states that share one stream of 32-bit words, so that
each step handles one token of every lane at once. Checkpoints hold all states and the place
in the stream at regular steps; decoding can begin at any of them. A checksum covers all.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Frequencies sum to 2 ** SCALE. States stay between LOW and 2 ** 63.
SCALE, LOW = 20, np.uint64(1 << 31)
#: Tokens coded in one step, and steps between checkpoints.
LANES, CHECKPOINT = 512, 256
_HEAD = struct.Struct("<4sQII")  # magic, tokens, checkpoints, words
_WORD = np.uint64(0xFFFFFFFF)


def quantised(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``2 ** SCALE``, at least 1 for each token that occurs."""
    total, whole = int(counts.sum()), 1 << SCALE
    if np.count_nonzero(counts) > whole // 2:
        raise ValueError(f"more than {whole // 2} different tokens")
    if not total:
        return np.zeros(len(counts), np.int64)
    found = np.where(counts > 0, np.maximum(1, np.floor(counts / total * whole)), 0).astype(np.int64)
    spare, order = whole - int(found.sum()), np.argsort(-found, kind="stable")
    found[order[0]] += max(0, spare)
    while spare < 0:  # rare tokens were rounded up: take it from the frequent ones
        for i in order:
            less = min(-spare, int(found[i]) // 2)
            if not less:
                break
            found[i] -= less
            spare += less
    return found


class Coder:
    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.token = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, tokens: np.ndarray) -> bytes:
        if len(tokens) and (int(tokens.max()) >= len(self.frequency) or not self.frequency[tokens].all()):
            raise ValueError("a token has no frequency: the texts have changed since they were counted")
        states, stream, saved, written = np.full(LANES, LOW, np.uint64), [], [], 0
        steps = -(-len(tokens) // LANES)
        frequency, start = self.frequency[tokens], self.start[tokens]
        for step in range(steps - 1, -1, -1):
            part = slice(step * LANES, (step + 1) * LANES)
            f, c = frequency[part], start[part]
            x = states[:len(f)]
            full = x >= f << np.uint64(63 - SCALE)
            stream.append((x[full] & _WORD).astype("<u4"))
            written += len(stream[-1])
            x = np.where(full, x >> np.uint64(32), x)
            states[:len(f)] = ((x // f) << np.uint64(SCALE)) + x % f + c
            if step % CHECKPOINT == 0:
                saved.append((written, states.copy()))
        places = np.array([written - n for n, _ in reversed(saved)], "<u4")
        lanes = np.array([x for _, x in reversed(saved)], "<u8")
        body = _HEAD.pack(b"RANS", len(tokens), len(saved), written) + places.tobytes() + lanes.tobytes() + b"".join(x.tobytes() for x in reversed(stream))
        return body + struct.pack("<I", zlib.crc32(body))

    def decode(self, block: bytes, first: int = 0, count: int | None = None) -> np.ndarray:
        """``count`` tokens (default: all) from the position ``first`` on."""
        body = memoryview(block)[:-4]
        if zlib.crc32(body) != struct.unpack("<I", block[-4:])[0]:
            raise ValueError("damaged block of tokens")
        _, n, checkpoints, words = _HEAD.unpack_from(body)
        places = np.frombuffer(body, "<u4", checkpoints, _HEAD.size)
        lanes = np.frombuffer(body, "<u8", checkpoints * LANES, _HEAD.size + 4 * checkpoints).reshape(-1, LANES)
        stream = np.frombuffer(body, "<u4", words, _HEAD.size + (4 + 8 * LANES) * checkpoints).astype(np.uint64)
        last = n if count is None else min(n, first + count)
        if first >= last:
            return np.zeros(0, np.uint32)
        point = first // (LANES * CHECKPOINT)
        states, at, found = lanes[point].copy(), int(places[point]), []
        begin = point * CHECKPOINT
        for step in range(begin, -(-last // LANES)):
            x = states[:min(LANES, n - step * LANES)]
            slot = x & np.uint64((1 << SCALE) - 1)
            token = self.token[slot]
            x = self.frequency[token] * (x >> np.uint64(SCALE)) + slot - self.start[token]
            empty = np.flatnonzero(x < LOW)
            x[empty] = (x[empty] << np.uint64(32)) | stream[at:at + len(empty)]
            at += len(empty)
            states[:len(x)] = x
            found.append(token)
        return np.concatenate(found)[first - begin * LANES:last - begin * LANES]
