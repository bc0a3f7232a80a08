"""Hashes of the runs of characters in many lines at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SEED = 42
PRIMES = [np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)]
# Runs hashed at once, few enough for their arrays to stay in a core's cache.
RUNS_AT_ONCE = 1 << 14
# Characters and rows of one piece of a column; the number of a row in its piece takes the upper bits of a key.
PIECE_LENGTH = 1 << 18
KEY_BITS = 52
PIECE_ROWS = 1 << (64 - KEY_BITS)


def _rotated(x: np.ndarray, by: int) -> np.ndarray:
    high = x << np.uint64(by)
    high |= x >> np.uint64(64 - by)
    return high


def _round(state: np.ndarray | np.uint64, word: np.ndarray) -> np.ndarray:
    mixed = word * PRIMES[1]
    mixed += state
    mixed = _rotated(mixed, 31)
    mixed *= PRIMES[0]
    return mixed


def run_hashes(points: np.ndarray, length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` values in ``points``, each read as four bytes, as ``xxhash64`` gives it for binary data."""
    runs = max(len(points) - length + 1, 0)
    out = np.empty(runs, np.uint64)
    for at in range(0, runs, RUNS_AT_ONCE):
        n = min(RUNS_AT_ONCE, runs - at)
        single = points[at : at + n + length - 1].astype(np.uint64)
        pairs = single[:-1] | (single[1:] << np.uint64(32))
        done = 0
        if length >= 8:
            one, two = int(PRIMES[0]), int(PRIMES[1])
            lanes = [np.uint64(s % (1 << 64)) for s in (SEED + one + two, SEED + two, SEED, SEED - one)]
            while length - done >= 8:
                lanes = [_round(lane, pairs[done + 2 * i : done + 2 * i + n]) for i, lane in enumerate(lanes)]
                done += 8
            h = sum((_rotated(lane, by) for lane, by in zip(lanes, (1, 7, 12, 18), strict=True)), np.uint64(0))
            for lane in lanes:
                h ^= _round(np.uint64(0), lane)
                h *= PRIMES[0]
                h += PRIMES[3]
        else:
            h = np.full(n, SEED + int(PRIMES[4]), np.uint64)
        h += np.uint64(4 * length)
        while length - done >= 2:
            h = _rotated(h ^ _round(np.uint64(0), pairs[done : done + n]), 27) * PRIMES[0] + PRIMES[3]
            done += 2
        if done < length:
            h = _rotated(h ^ (single[done : done + n] * PRIMES[0]), 23) * PRIMES[1] + PRIMES[2]
        h = (h ^ (h >> np.uint64(33))) * PRIMES[1]
        h = (h ^ (h >> np.uint64(29))) * PRIMES[2]
        out[at : at + n] = h ^ (h >> np.uint64(32))
    return out


def shingle_hashes(rows: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, how many each row has): of all runs of ``length`` characters in every line; a shorter line is one run.

    Rows that are lists hold such hashes already.
    """
    if not pa.types.is_string(rows.type):
        return rows.flatten().to_numpy(zero_copy_only=False).view(np.uint64), pc.list_value_length(rows).to_numpy(zero_copy_only=False)
    lines = rows.to_pylist()
    points = np.frombuffer("".join(lines).encode("utf-32-be"), "<u4")
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    counts = np.maximum(sizes - length + 1, 1)
    firsts = np.cumsum(counts) - counts
    places = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - firsts, counts)
    hashes = np.append(run_hashes(points, length), np.uint64(0)).take(places, mode="clip")
    for i in np.flatnonzero(sizes < length).tolist():
        hashes[firsts[i]] = xxhash.xxh64_intdigest(lines[i].encode("utf-32-be"), SEED)
    return hashes, counts


def pieces(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """The same rows of all ``columns``, piece by piece, so that long lines don't fill the memory."""
    lengths = [(pc.utf8_length if pa.types.is_string(c.type) else pc.list_value_length)(c).to_numpy(zero_copy_only=False) for c in columns]
    ends, at = np.cumsum(np.sum(lengths, axis=0, dtype=np.int64)), 0
    while at < len(ends):
        full = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PIECE_LENGTH, "right"))
        end = max(at + 1, min(full, at + PIECE_ROWS))
        yield [c.slice(at, end - at) for c in columns]
        at = end


def smallest(hashes: np.ndarray, counts: np.ndarray, most: int) -> pa.Array:
    """The ``most`` smallest different hashes of each row, as signed numbers in order."""
    signed, n, width = hashes.view(np.int64), len(counts), 4 * most
    last = np.iinfo(np.int64).max
    # Of a long row only hashes below a limit are sorted, about twice as many as it takes.
    limits = np.where(counts <= width, last, (2.0**65 * most / np.maximum(counts, width) - 2.0**63).astype(np.int64))
    chosen = np.flatnonzero(signed <= np.repeat(limits, counts))
    row = np.repeat(np.arange(n), counts)[chosen]
    sizes = np.bincount(row, minlength=n)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    table, fits = np.full((n, width), last), place < width
    table[row[fits], place[fits]] = signed[chosen[fits]]
    table.sort(axis=1)

    def different() -> np.ndarray:
        new = np.column_stack([np.ones(n, bool), table[:, 1:] != table[:, :-1]]) & (table != last)
        return new & (np.cumsum(new, axis=1) <= most)

    unsure = (sizes > width) | ((counts > width) & (different().sum(axis=1) < most))
    starts = np.cumsum(counts) - counts
    for i in np.flatnonzero(unsure).tolist():
        low = np.unique(signed[starts[i] : starts[i] + counts[i]])[:most]
        table[i] = last
        table[i, : len(low)] = low
    kept = different()
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(kept.sum(axis=1))).astype(np.int32), table[kept])


def keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Every different hash of each row of a piece, in order: the number of the row, then the lower ``KEY_BITS`` bits of the hash."""
    row = np.repeat(np.arange(len(counts), dtype=np.uint64) << np.uint64(KEY_BITS), counts)
    found = np.sort(row | (hashes & np.uint64((1 << KEY_BITS) - 1)))
    return found[np.append(True, found[1:] != found[:-1])[: len(found)]]


def per_row(found: np.ndarray, rows: int) -> np.ndarray:
    """How many of the ``keys`` in ``found`` belong to each row."""
    return np.bincount((found >> np.uint64(KEY_BITS)).astype(np.int64), minlength=rows)
