"""XXH64 (Collet, 2014) of short inputs over arrays, so that tasks draw the same lots as ``xxhash64`` in a query."""

import numpy as np

_SEED = 42
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
).reshape(5, 1)


def xxhash64(*inputs: np.ndarray | bytes) -> np.ndarray:
    """The hash of arrays of 64-bit integers and constants of under 8 bytes, each seeded by the hash before it."""
    state = np.array([_SEED], np.uint64)
    for value in inputs:
        state = (
            _mix_bytes(state, value)
            if isinstance(value, bytes)
            else _mix_words(state, value.view(np.uint64))
        )
        state = (state ^ (state >> 33)) * _P2
        state = (state ^ (state >> 29)) * _P3
        state = state ^ (state >> 32)
    return state.view(np.int64)


def _mix_words(seed: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (
        _rotate_left((seed + _P5 + 8) ^ (_rotate_left(words * _P2, 31) * _P1), 27) * _P1
        + _P4
    )


def _mix_bytes(seed: np.ndarray, data: bytes) -> np.ndarray:
    state = seed + _P5 + len(data)
    if len(data) >= 4:
        state = (
            _rotate_left(state ^ (int.from_bytes(data[:4], "little") * _P1), 23) * _P2
            + _P3
        )
        data = data[4:]
    for byte in data:
        state = _rotate_left(state ^ (byte * _P5), 11) * _P1
    return state


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return (words << bits) | (words >> (64 - bits))
