"""Words of many texts at once, as 64-bit numbers, and arrays of numbers packed into bytes.

A word's number is a hash of its UTF-8 bytes, so tasks agree on it without a shared dictionary. Two of n distinct
words share a number with a chance of about n * n / 2 ** 65.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words hashed together.
WINDOW = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Numbers whose bits all depend on all bits of ``x``; different for different ``x``."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes, fold: bool = True) -> np.ndarray:
    """A number for each byte: 0 between words, the same for A-Z as for a-z with ``fold``, and else its own."""
    folded = np.arange(256)
    folded[65:91] += 32 * fold
    values = mix(folded.astype(np.uint64) + np.uint64(1))
    values[list(separators)] = 0
    return values


SPACES = b" \t\n\v\f\r"
#: Words between ASCII white space, in any case or the same one, and words of letters, digits and non-ASCII characters.
BETWEEN_SPACES = byte_values(SPACES)
SAME_CASE = byte_values(SPACES, fold=False)
ALPHANUMERIC = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


class Powers:
    """Powers of a number modulo 2 ** 64, as many as were ever asked for."""

    def __init__(self, base: np.uint64):
        self.base, self.known = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if n > len(self.known):
            steps = np.full(max(n, 2 * len(self.known)), self.base, np.uint64)
            steps[0] = 1
            self.known = np.cumprod(steps, dtype=np.uint64)
        return self.known[:n]


RISING, FALLING = Powers(BASE), Powers(INVERSE)


def find_words(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, where each word starts in them, and how many words each text has.

    ``values`` is one of the tables of bytes above. A null text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_word = (values != 0)[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = is_word[firsts]
    starts = np.flatnonzero(begins)
    return data, starts, np.diff(np.searchsorted(starts, offsets))


def hash_found(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The numbers of the words that ``find_words`` has found."""
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), WINDOW):
        some = starts[at : at + WINDOW]
        end = starts[at + WINDOW] if at + WINDOW < len(starts) else len(data)
        terms = values[data[some[0] : end]] * RISING.upto(end - some[0])
        some = some - some[0]
        out[at : at + WINDOW] = np.add.reduceat(terms, some) * FALLING.upto(int(some[-1]) + 1)[some]
    return mix(out)


def hash_words(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words in a row, and how many words each text has."""
    data, starts, per_text = find_words(texts, values)
    return hash_found(data, starts, values), per_text


def pack(numbers: np.ndarray) -> bytes:
    """``numbers``, none below zero, as compressed bytes that take no more room than the largest needs."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max()) if len(numbers) else 0))
    # Bytes of equal weight lie together, as the upper ones are alike.
    planes = np.ascontiguousarray(small.view(np.uint8).reshape(len(small), small.itemsize).T)
    return bytes([small.itemsize]) + len(small).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    width, n = data[0], int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(pa.decompress(data[9:], n * width, "zstd"), np.uint8).reshape(width, n)
    return np.ascontiguousarray(planes.T).reshape(-1).view(f"<u{width}")


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Ascending ``numbers`` as the steps between them."""
    return pack(np.diff(numbers, prepend=numbers.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)
