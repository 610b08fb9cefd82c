"""Remove passages that other documents already hold, by content-defined chunks.

A gear rolling hash over the last 16 bytes decides at which words a text is cut,
about every fourth. Cuts depend on the nearby text alone, so a passage is cut
alike wherever it stands, and an insertion shifts nothing behind it. Such short
chunks recur by chance in a large corpus, so each is digested together with as
many of the next ones as make up ``min_words`` words. Of equal digests the first
occurrence (by id, then place) is kept, the words of the others are removed. One
copy of every chunk always remains.

A long run of words without a cut is cut every ``MAX_WORDS`` words. Words are
separated by ASCII white space; in scripts without spaces each character is a word.
Null texts and texts of fewer than ``min_words`` words are left alone, as are rows
without an id. Rows that share an id and a text are one document; rows that share an id
alone are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxtally.llm.staging import stage
from dxtally.llm.text_arrays import Texts, map_texts, mix

MIN_WORDS, MAX_WORDS = 16, 64
#: Bits of the filter that is sent to all tasks, whatever the size of the corpus.
FILTER_BITS = 1 << 27

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_CUT = np.uint32(0b11 << 14)

_FIELDS = ["start", "end", "word", "last_word", "digest"]
_CHUNKS = "id {}, text_hash int, start int, end int, word int, last_word int, digest bigint"
#: What tells a document from others: its id, and its text where ids repeat.
_DOCUMENT = ["id", "text_hash"]


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte. Bits 0 to 15 depend on the last 16 bytes only."""
    value = _GEAR[data]
    for reach in (1, 2, 4, 8):
        before = value[:-reach] << np.uint32(reach)
        value = value.copy()
        value[reach:] += before
    return value


def chunks(column: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """Each run of chunks: its text, then the bytes and words it spans there, and its digest."""
    texts = Texts(column)
    texts.cut_spaceless()
    n = len(texts.start)
    # The text before this one must not reach into its first bytes.
    far = texts.start - texts.offsets[texts.owner] >= 16
    cut = far & (rolling_hash(texts.data)[np.maximum(texts.start - 1, 0)] & _CUT == 0)
    cut[texts.first[:-1][texts.counts > 0]] = True
    begins = np.flatnonzero(cut)
    cut |= (np.arange(n) - np.repeat(begins, np.diff(np.append(begins, n)))) % MAX_WORDS == 0
    begins = np.flatnonzero(cut)
    ends = np.append(begins[1:], n)[: len(begins)]
    last = np.searchsorted(ends, begins + min_words)
    whole = last < len(ends)
    begins, ends = begins[whole], ends[last[whole]]
    owner = texts.owner[begins]
    inside = ends <= texts.first[owner + 1]
    begins, ends, owner = begins[inside], ends[inside], owner[inside]
    start, end = texts.start[begins], texts.end[ends - 1]
    places = (start - texts.offsets[owner], end - texts.offsets[owner], begins - texts.first[owner], ends - texts.first[owner])
    return owner, *(x.astype(np.int32) for x in places), texts.hashes(start, end).view(np.int64)


def _chunk_rows(documents: DataFrame, doc_id: str, text: str, min_words: int, seen: np.ndarray | None = None) -> DataFrame:
    """One row per run of chunks; with a filter, only for those that may occur more than once."""
    rows = documents.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.hash(text).alias("text_hash"), F.col(text).alias("_text"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = chunks(batch.column("_text"), min_words)
        if seen is not None:
            keep = in_filter(seen, found[-1])
            found = [x[keep] for x in found]
        owner = pa.array(found[0])
        return pa.RecordBatch.from_arrays([*(batch.column(c).take(owner) for c in _DOCUMENT), *map(pa.array, found[1:])], [*_DOCUMENT, *_FIELDS])

    return map_texts(rows, "_text", _CHUNKS.format(documents.schema[doc_id].dataType.simpleString()), work)


def in_filter(seen: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Whether each digest's bit is set; also true, rarely, for a digest that was not put in."""
    bit = digest.view(np.uint64) % np.uint64(FILTER_BITS)
    return seen[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


def filter_of(repeated: DataFrame) -> np.ndarray:
    """A bit for each digest's place among ``FILTER_BITS``, gathered as at most 2^21 integers."""
    bit = F.expr(f"digest & {FILTER_BITS - 1}")
    words = repeated.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    seen = np.zeros(FILTER_BITS // 64, np.int64)
    seen[found["word"].to_numpy()] = found["bits"].to_numpy()
    return seen.view(np.uint8)


def repeated_spans(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The passages to remove: ``doc_id``, first and last byte ``start, end``, ``words``, ``kept_in``, ``text_hash``.

    ``kept_in`` lists the documents that hold the first occurrences, ``text_hash`` tells texts with the same id apart.
    """
    every = _chunk_rows(documents, doc_id, text, min_words)
    repeated = every.groupBy("digest").agg(F.min(F.struct(*_DOCUMENT, "start")).alias("first"), F.count("*").alias("n"))
    repeated = stage(repeated.where("n > 1").select("digest", "first"), "repeated-chunks")
    again = _chunk_rows(documents, doc_id, text, min_words, filter_of(repeated)).join(repeated, "digest")
    again = again.where(F.struct(*_DOCUMENT, "start") != F.col("first"))
    run = F.struct("start", "end", "word", "last_word", F.col("first.id").alias("kept_in"))
    own = again.groupBy(*_DOCUMENT).agg(F.array_sort(F.collect_set(run)).alias("runs"))
    kind = documents.schema[doc_id].dataType.simpleString()

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("runs")
            owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            start, end, word, last_word, kept_in = lists.flatten().flatten()
            word, last_word = word.to_numpy(), last_word.to_numpy()
            # Runs that overlap or touch are one passage; both their ends rise with their starts.
            opens = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (word[1:] > last_word[:-1])))[: len(owner)]
            closes = np.append(opens[1:], len(owner))[: len(opens)] - 1
            holders = [kept_in[a : b + 1].unique().to_pylist() for a, b in zip(opens, closes, strict=True)]
            own_id, text_hash = (batch.column(c).take(pa.array(owner[opens])) for c in _DOCUMENT)
            yield pa.RecordBatch.from_arrays(
                [own_id, start.take(pa.array(opens)), end.take(pa.array(closes)),
                 pa.array(last_word[closes] - word[opens]), pa.array(holders, pa.list_(kept_in.type)), text_hash],
                ["id", "start", "end", "words", "kept_in", "text_hash"],
            )

    return own.mapInArrow(unite, f"id {kind}, start int, end int, words int, kept_in array<{kind}>, text_hash int").withColumnRenamed("id", doc_id)


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without the repeated passages, with all their columns; those left without a word go."""
    spans = repeated_spans(documents, doc_id, text, min_words).withColumnRenamed(doc_id, "id")
    spans = spans.groupBy(*_DOCUMENT).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    # The rows' own columns stay in a struct, so that none clashes with those made here.
    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.hash(text).alias("text_hash"))
    before = F.col("row")[text]
    raw = before.cast("binary")
    # The text between the end of one span and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    starts = F.concat(F.col("spans.start"), F.array(F.octet_length(before)))
    parts = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda x: F.substring(raw, x["a"] + 1, x["b"] - x["a"]).cast("string"))
    after = F.when(F.col("spans").isNull(), before).otherwise(F.array_join(parts, ""))
    cut = rows.join(spans, _DOCUMENT, "left").select("row", "spans", after.alias("after"))
    cut = cut.where(F.col("spans").isNull() | F.col("after").rlike(r"[^\x20\x09-\x0D]"))
    return cut.select(*(F.col("after").alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns))
