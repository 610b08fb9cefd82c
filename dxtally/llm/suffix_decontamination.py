"""Find benchmark passages in training text with suffix arrays.

The training texts are cut into shards of a few megabytes. Each shard gets a
suffix array over its words, in which every suffix of every benchmark item is
looked up by binary search. That gives the longest verbatim match of each
suffix and all places of the matches that are long enough to count. A document
with such a match is contaminated.

Words are runs of letters and digits, with A-Z as a-z; every character beyond
ASCII counts as a letter. A match counts if it has ``window`` words, or is a
whole item that has fewer. Null or empty texts and items match nothing. Items
that share an id are one item; a match of an item without an id marks the words
but isn't listed.

The shards stay where the scan puts them, so documents need no shuffle.
Benchmarks of any size are searched in blocks of ``BLOCK_BYTES`` of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxtally.llm.text_arrays import ALPHANUMERIC, Texts, map_texts

WINDOW = 10
#: Benchmark text that is searched for in one pass.
BLOCK_BYTES = 16 << 20


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """All places, sorted by the ``depth`` symbols that begin there; 0 stands beyond the end.

    Each round sorts by several ranks of the round before, put together in one integer.
    """
    rank, known = symbols.astype(np.uint64), 1
    while True:
        bits = max(1, int(rank.max(initial=0)).bit_length())
        joined = max(2, min(64 // bits, -(-depth // known)))
        key = rank.copy()
        for k in range(1, joined):
            key <<= np.uint64(bits)
            key[: max(0, len(rank) - k * known)] |= rank[k * known :]
        order = np.argsort(key)
        known *= joined
        ranked = key[order]
        if known >= depth:
            return order
        rank = np.empty(len(order), np.uint64)
        rank[order] = np.append(0, np.cumsum(ranked[1:] != ranked[:-1])) + 1


@dataclass
class Suffixes:
    """The words of some benchmark items; item k has the words ``first[k]:first[k + 1]``."""

    words: np.ndarray
    first: np.ndarray
    ids: list[str | None]

    def __post_init__(self) -> None:
        size = np.diff(self.first)
        self.item = np.repeat(np.arange(len(size)), size)
        self.left = np.repeat(self.first[1:], size) - np.arange(len(self.words))
        self.longest = int(size.max(initial=0))


def _bisect(shard: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, value: np.ndarray) -> np.ndarray:
    """For each range of the suffix array, the first place whose symbol at ``depth`` isn't below the value."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        below = open_ & (shard[order[np.minimum(middle, len(order) - 1)] + depth] < value)
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def search(shard: np.ndarray, order: np.ndarray, queries: np.ndarray, suffixes: Suffixes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Look up every suffix: its longest match and where one begins, and the range of the matches that count.

    ``shard`` holds ``suffixes.longest`` zeros more than ``order`` has places.
    """
    n = len(queries)
    longest, place = np.zeros(n, np.int64), np.full(n, -1)
    low, high = np.zeros(n, np.int64), np.full(n, len(order))
    found = np.zeros((2, n), np.int64)
    needed = np.where(np.diff(suffixes.first)[suffixes.item] < window, np.diff(suffixes.first)[suffixes.item], window)
    alive = np.arange(n)
    for depth in range(suffixes.longest):
        alive = alive[suffixes.left[alive] > depth]
        value = queries[alive + depth]
        alive, value = alive[value > 0], value[value > 0]
        if not len(alive):
            break
        left = _bisect(shard, order, low[alive], high[alive], depth, value)
        right = _bisect(shard, order, left, high[alive], depth, value + 1)
        some = left < right
        alive = alive[some]
        low[alive], high[alive] = left[some], right[some]
        longest[alive], place[alive] = depth + 1, order[low[alive]]
        full = alive[needed[alive] == depth + 1]
        found[0, full], found[1, full] = low[full], high[full]
    return longest, place, found[0], found[1]


def _merged(ranges: np.ndarray) -> np.ndarray:
    """Ranges of words (rows of start and end) as disjoint ranges in order."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    opens = np.append(True, ranges[1:, 0] > reach[:-1])
    return np.column_stack([ranges[opens, 0], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(ranges) - 1)]])


def _matches(column: pa.Array, suffixes: Suffixes, window: int) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, set[str]]], dict[int, tuple[int, int]]]:
    """Words of each text; by text, the hit ranges of words and the ids of items; and its longest match."""
    texts = Texts(column, ALPHANUMERIC)
    if not len(texts.start) or not len(suffixes.words):
        return texts.counts, {}, {}
    vocabulary, symbols = np.unique(texts.words(lower=True), return_inverse=True)
    place = np.arange(len(symbols)) + texts.owner  # a 0 parts neighbouring texts
    size = len(symbols) + len(texts)
    shard = np.zeros(size + suffixes.longest + 1, np.int64)
    shard[place] = symbols + 1
    at = np.minimum(np.searchsorted(vocabulary, suffixes.words), len(vocabulary) - 1)
    queries = np.where(vocabulary[at] == suffixes.words, at + 1, 0)
    order = suffix_array(shard[:size], suffixes.longest)
    longest, where, low, high = search(shard, order, queries, suffixes, window)
    owner = np.searchsorted(texts.first[1:] + np.arange(1, len(texts) + 1), np.arange(size), side="right")
    runs = high - low
    query = np.repeat(np.arange(len(queries)), runs)
    begin = order[np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(low, runs)]
    text, item = owner[begin], suffixes.item[query]
    word = begin - text - texts.first[text]
    length = np.minimum(np.diff(suffixes.first)[item], window)
    by_text = np.argsort(text, kind="stable")
    hits: dict[int, tuple[np.ndarray, set[str]]] = {}
    edges = np.flatnonzero(np.diff(text[by_text])) + 1
    for own in np.split(by_text, edges) if len(by_text) else []:
        names = {suffixes.ids[k] for k in np.unique(item[own])} - {None}
        hits[int(text[own[0]])] = _merged(np.column_stack([word[own], word[own] + length[own]])), names
    best: dict[int, tuple[int, int]] = {}
    for k in np.flatnonzero(longest >= np.minimum(window, np.diff(suffixes.first)[suffixes.item])):
        text_of = int(owner[where[k]])
        best[text_of] = max(best.get(text_of, (0, 0)), (int(longest[k]), int(where[k] - text_of - texts.first[text_of])))
    return texts.counts, hits, best


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Suffixes]:
    """The benchmark in blocks of bounded size; one empty block if it has no text."""

    def block(rows: list) -> Suffixes:
        texts = Texts(pa.array([r[1] for r in rows], pa.string()), ALPHANUMERIC)
        return Suffixes(texts.words(lower=True), texts.first, [r[0] for r in rows])

    rows, held, made = [], 0, False
    for row in benchmark.select(F.col(item_id).cast("string"), text).where(F.col(text).isNotNull()).distinct().toLocalIterator():
        rows.append(row)
        held += len(row[1])
        if held >= BLOCK_BYTES:
            yield block(rows)
            rows, held, made = [], 0, True
    if rows or not made:
        yield block(rows)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, doc_text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW, found: str = "contamination",
) -> DataFrame:
    """Add a column ``found`` to the documents.

    It has ``n_words``; ``hits``, the hit ranges of words as alternating start
    and end; ``items``, the ids of the items found; and ``longest`` and
    ``longest_at``, the longest match of an item's suffix and its first word.
    """
    kind = "struct<n_words: bigint, hits: array<bigint>, items: array<string>, longest: bigint, longest_at: bigint>"
    arrow = pa.struct(
        {"n_words": pa.int64(), "hits": pa.list_(pa.int64()), "items": pa.list_(pa.string()), "longest": pa.int64(), "longest_at": pa.int64()}
    )
    documents = documents.withColumn(found, F.lit(None).cast(kind))
    for suffixes in _blocks(benchmark, item_id, item_text):

        def work(batch: pa.RecordBatch, suffixes: Suffixes = suffixes) -> pa.RecordBatch:
            counts, hits, best = _matches(batch.column(doc_text), suffixes, window)
            out = []
            for k, before in enumerate(batch.column(found).to_pylist()):
                ranges, names = hits.get(k, (np.zeros((0, 2), np.int64), set()))
                before = before or {"hits": [], "items": [], "longest": 0, "longest_at": 0}
                if before["hits"]:
                    ranges = _merged(np.concatenate([ranges, np.reshape(before["hits"], (-1, 2))]))
                length, at = max(best.get(k, (0, 0)), (before["longest"], before["longest_at"]))
                out.append({"n_words": int(counts[k]), "hits": ranges.ravel(), "items": sorted(names | set(before["items"])), "longest": length, "longest_at": at})
            return batch.set_column(batch.schema.get_field_index(found), found, pa.array(out, arrow))

        documents = map_texts(documents, doc_text, documents.schema, work)
    return documents


def contamination_report(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words, hit words, items found (with a digest of their ids) and longest match."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = find_contamination(rows, benchmark)
    hit = F.aggregate(
        F.sequence(F.lit(0), F.size("contamination.hits") - 2, F.lit(2)), F.lit(0).cast("long"),
        lambda total, k: total + F.get("contamination.hits", k + 1) - F.get("contamination.hits", k),
    )
    return found.select(
        "doc_id", "contamination.n_words", F.when(F.size("contamination.hits") > 0, hit).otherwise(0).alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("contamination.hits") > 0).alias("contaminated"),
        F.col("contamination.items").alias("items"), F.col("contamination.longest").alias("longest_match"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without a benchmark passage, with all their columns."""
    found = "contamination"
    while found in documents.columns:
        found = f"_{found}"
    return find_contamination(documents, benchmark, text, found=found).where(F.size(f"{found}.hits") == 0).drop(found)
