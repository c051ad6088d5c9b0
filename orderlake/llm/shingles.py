"""Hashes of word runs, computed over whole texts with numpy."""

from __future__ import annotations

import re

import numpy as np

#: Texts are hashed in parts of about so many bytes, which bounds the memory a long one takes.
PART = 1 << 17
_SPACE_BYTE = re.compile(rb"[\x20\x09-\x0D]")
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 64, 256, np.uint64)
_BYTE_VALUES[_SPACE] = 0
_STEP = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def _step_powers(n: int) -> np.ndarray:
    """Powers of the step and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        inverse = pow(_STEP, -1, 1 << 64)
        steps = np.array([[_STEP], [inverse]], np.uint64).repeat(1 << n.bit_length(), axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, words being separated by ASCII white space."""
    data, found, at = np.frombuffer(text, np.uint8), [np.zeros(0, np.uint64)], 0
    while at < len(data):
        space = _SPACE_BYTE.search(text, at + PART)  # parts end between words
        end = space.start() if space else len(data)
        found.append(_part_hashes(data[at:end]))
        at = end
    return np.concatenate(found)


def _part_hashes(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _step_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words; none in shorter texts."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    block, width, runs, done = words, 1, None, 0
    while True:
        if length & width:  # runs of the lower bits of length, then this block after them
            if runs is None:
                runs, done = block, width
            else:
                n = len(words) - done - width + 1
                runs = runs[:n] * np.uint64(pow(_STEP, width, 1 << 64)) + block[done:done + n]
                done += width
        if done == length:
            return mix(runs)
        n = len(block) - width
        block = block[:n] * np.uint64(pow(_STEP, width, 1 << 64)) + block[width:]
        width *= 2
