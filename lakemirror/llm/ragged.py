"""Ragged arrays stored as a flat array plus bounds (offsets): list i is ``flat[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds: their cumulative sum with a leading zero."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flat element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def places(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each flat element within its list."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def time_major_order(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices in time-major order and the bounds of each step, for iterating over all lists in lockstep.

    Step t holds element t of every list that is long enough. Lists are sorted by descending length, so the lists
    active in a step are a prefix of those in the previous step.
    """
    lengths = np.diff(bounds)
    starts = bounds[:-1][np.argsort(-lengths, kind="stable")]
    step_bounds = lengths_to_bounds(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    return starts[places(step_bounds)] + parent_indices(step_bounds), step_bounds


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero, and booleans are summed as integers."""
    is_nonempty = np.diff(bounds) > 0
    totals = np.zeros(
        (len(is_nonempty), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    totals[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], axis=0, dtype=totals.dtype
    )
    return totals


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and bounds."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and bounds of an Arrow string or binary array without nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each list, without copying them."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes 64-bit integers evenly across all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, bounds = flat_bytes(strings)
    return segment_sums(
        mix64(((places(bounds) + 1) * 256 + data).astype(np.uint64)), bounds
    )
