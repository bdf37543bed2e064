"""Words of UTF-8 texts as 64-bit hashes, computed with numpy over many texts at once."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that spreads bits
STEP = 0xD6E8FEB86659FD93  # odd base of the position weights
BACK = pow(STEP, -1, 1 << 64)
SPACE = b"\t\n\v\f\r "
PIECE = 1 << 19  # bytes hashed at a time; arrays of this size stay in cached, already mapped memory


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values; different inputs stay different."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``fold_case`` white space is 0 and A-Z count as a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * MIX)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        values[list(SPACE)] = 0
    return values


def sorted_order(values: np.ndarray) -> np.ndarray:
    """Stable argsort of unsigned 64-bit hashes.

    Sorts the high bits joined with the positions, which is many times faster than an argsort, and falls back
    to that where values differ in their low bits alone.
    """
    low = np.uint64(max(1, (len(values) - 1).bit_length()))
    joined = np.sort((values >> low << low) | np.arange(len(values), dtype=np.uint64))
    order = (joined & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    found = values[order]
    return order if (found[1:] >= found[:-1]).all() else np.argsort(values, kind="stable")


def pieces(sizes: np.ndarray, most: int = PIECE) -> list[tuple[int, int]]:
    """Runs of consecutive texts of at most ``most`` bytes together, or of one longer text."""
    ends, out, low = np.cumsum(sizes), [], 0
    while low < len(sizes):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + most, "right")))
        out.append((low, high))
        low = high
    return out


def narrowed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, all lowest bytes first, then all second ones: equal bytes compress."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def widened(data: bytes, width: int) -> np.ndarray:
    """The values that ``narrowed`` has packed."""
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view("<u8")[:, 0]


def word_hashes(raw: bytes, sizes: list[int | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in the joined texts ``raw``, and how many each text has; ``sizes`` are their lengths.

    Words are what ASCII white space separates, with A-Z in lower case.
    """
    data = np.frombuffer(raw, np.uint8)
    sizes = np.array([size or 0 for size in sizes], np.int64)
    hashes, counts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    values = byte_values(fold_case=True)
    longest = max((int(sizes[low:high].sum()) for low, high in pieces(sizes)), default=0)
    forth, back = powers(STEP, longest), powers(BACK, longest)
    for low, high in pieces(sizes):
        ends = np.cumsum(sizes[low:high])
        piece = values[data[at:at + ends[-1]]]
        at += ends[-1]
        inside = piece != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = ends[:-1][ends[:-1] < len(piece)]
        first[begins] = inside[begins]
        starts = np.flatnonzero(first)
        counts.append(np.diff(np.searchsorted(starts, ends), prepend=0))
        if len(starts):
            piece *= forth[:len(piece)]
            hashes.append(mixed(np.add.reduceat(piece, starts) * back[starts]))
    return np.concatenate(hashes), np.concatenate(counts)


def shingles(raw: bytes, sizes: list[int | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``words`` words, text after text, and how many each text has.

    A text of fewer words has one shingle, the whole; a text without words has none.
    """
    hashes, counts = word_hashes(raw, sizes)
    ends = np.cumsum(counts)
    rolled = hashes.copy()
    for k in range(1, words):
        rolled[:-k] = mixed(rolled[:-k]) + hashes[k:]
    whole = np.arange(len(hashes)) <= np.repeat(ends, counts) - words  # a full shingle starts here
    for i in np.flatnonzero((counts > 0) & (counts < words)):
        rest = hashes[ends[i] - counts[i]:ends[i]]
        rolled[ends[i] - counts[i]] = np.bitwise_xor.reduce(mixed(rest + np.arange(1, len(rest) + 1, dtype=np.uint64)))
        whole[ends[i] - counts[i]] = True
    rolled, owner = mixed(rolled[whole]), np.repeat(np.arange(len(counts)), counts)[whole]
    order = sorted_order(rolled)
    ordered, owners = rolled[order], owner[order]
    new = np.ones(len(rolled), bool)
    new[order[1:][(ordered[1:] == ordered[:-1]) & (owners[1:] == owners[:-1])]] = False
    return rolled[new], np.bincount(owner[new], minlength=len(counts))
