"""Words of many texts at once, as flat numpy arrays.

Operators that look at every word of every text work on Arrow batches: the
text column's bytes are read in place, word borders are found by a lookup
table over bytes, and each word gets a 64-bit hash. No Python object is made
for a word. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are taken together until they hold this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20
#: Rows taken together at most, so that a row's number fits in 16 bits.
SLICE_ROWS = 50_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection, so different values stay different."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_table(members: Iterable[int]) -> np.ndarray:
    """A table of 256 flags that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACE_SEPARATED = ~byte_table([0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])

#: The first two bytes (from 0xE000 on) of characters in scripts that put no spaces between words:
#: Thai to Tibetan, Burmese, Khmer, kana and ideographs with their punctuation and wide forms.
_SPACELESS = np.zeros(0x2000, bool)
for _low, _high in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE383), (0xE390, 0xE9BF), (0xEFA4, 0xEFAB), (0xEFBC, 0xEFBE), (0xF0A0, 0xF0B3)):
    _SPACELESS[_low - 0xE000 : _high - 0xE000 + 1] = True

_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[0x41:0x5B] = _CODES[0x61:0x7B]

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's powers and their inverses, for positions below n."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if size > 2 * SLICE_BYTES:
            return made[0], made[1]
        _powers = made[0], made[1]
    return _powers


class Texts:
    """The bytes of several texts and the words in them.

    ``offsets[i]:offsets[i + 1]`` are the bytes of text i, and
    ``first[i]:first[i + 1]`` its words; ``start``, ``end`` and ``owner`` give
    each word's bytes and text.
    """

    def __init__(self, column: pa.Array, word_bytes: np.ndarray = SPACE_SEPARATED):
        column = column.cast(pa.large_binary()).fill_null(b"")
        buffers = column.buffers()
        at = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
        whole = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
        self.data = whole[at[0] : at[-1]]
        self.offsets = at - at[0]
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = word_bytes[self.data]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        borders = np.unique(self.offsets[1:-1])
        borders = borders[(borders > 0) & (borders < len(self.data))]
        opens[borders] = inside[borders + 1]
        closes[borders - 1] = inside[borders]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.owner = np.repeat(np.arange(len(column)), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def cut_spaceless(self) -> None:
        """Make each character a word of its own where a script has no spaces between words."""
        at = np.flatnonzero(self.data >= 0xE0)
        at = at[_SPACELESS[(self.data[at].astype(np.int64) << 8 | self.data[at + 1]) - 0xE000]] if len(at) else at
        if len(at):
            cuts = np.union1d(at, at + np.where(self.data[at] >= 0xF0, 4, 3))
            self.start, self.end = np.union1d(self.start, np.setdiff1d(cuts, self.end)), np.union1d(self.end, np.setdiff1d(cuts, self.start))
            self.first = np.searchsorted(self.start, self.offsets)
            self.owner = np.repeat(np.arange(len(self)), np.diff(self.first))

    def beginnings(self, letters: int) -> np.ndarray:
        """Where the first ``letters`` characters of each word end."""
        opens = (self.data & 0xC0) != 0x80
        characters = np.append(np.flatnonzero(opens), np.full(letters, len(self.data)))
        return np.minimum(self.end, characters[np.cumsum(opens)[self.start] - 1 + letters])

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.first)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """The sum over each text of a value per byte."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])

    def hashes(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
        powers, inverses = _powers_up_to(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_LOWER_CODES if lower else _CODES)[self.data] * powers[: len(self.data)], out=total[1:])
        return mix((total[end] - total[start]) * inverses[start] + (end - start).astype(np.uint64))

    def words(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z as a-z if ``lower``."""
        return self.hashes(self.start, self.end, lower)


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words within one text, and the place of its first word."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    at = np.flatnonzero(left >= size)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        value = mix(value + words[at + k] * np.uint64(2 * k + 3))
    return value, at


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of up to ``SLICE_ROWS`` rows with about ``SLICE_BYTES`` of text; one longer text stays whole."""
    length = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    total, at = np.cumsum(length), 0
    while at < len(total):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
        to = min(to, at + SLICE_ROWS)
        yield batch.slice(at, to - at)
        at = to


#: Called to free what earlier tasks keep in a worker for the next of their kind.
worker_caches: list[Callable[[], None]] = []


def free_caches() -> None:
    """Free the caches of this worker process; a function of its own, so that it sees the worker's list."""
    for free in worker_caches:
        free()


def map_texts(
    rows: DataFrame, text: str, schema: str, work: Callable[[pa.RecordBatch], pa.RecordBatch], keep_caches: bool = False
) -> DataFrame:
    """Apply ``work`` to runs of rows of bounded size; needs no shuffle.

    Spark uses its Python workers again for other jobs. So that memory doesn't add up
    over them, the caches in ``worker_caches`` are freed first, unless ``work`` needs them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not keep_caches:
            free_caches()
        for batch in batches:
            for part in slices(batch, text):
                yield work(part)

    return rows.mapInArrow(run, schema)


def one_per_id(rows: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row for each id: that with the smallest hash of its text, wherever it stands."""
    rest = [c for c in rows.columns if c not in (doc_id, text)]
    least = F.min(F.struct(F.xxhash64(text).alias("_hash"), text, *rest))
    return rows.groupBy(doc_id).agg(least.alias("_row")).select(doc_id, *[F.col(f"_row.{c}") for c in (text, *rest)])
