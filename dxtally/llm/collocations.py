"""Phrases that occur more often than their parts would suggest, by set-oriented mining.

The occurrences of phrases form sorted relations of place and phrase. The relation of
words is joined with itself on adjacent places, which gives the occurrences of pairs;
these are counted in groups, and only those of frequent groups are kept, written and
joined for the next length. A phrase is the join of two that overlap in all but its
first and last word, so both must be frequent.

As the relations are sorted by place, the only partner of an occurrence is the next one, and
only if it stands right behind it in the same piece of text. Each row of a stored relation holds
the occurrences in a few pieces as packed arrays, so any task can join it. Between the passes,
counts are all that is shuffled, added up before and after; no phrase, however frequent,
meets in one task.

The kept groups reach the tasks as a filter of fixed size. It may let a few
occurrences of rare groups through, which the next count removes, as each count is exact.
Words and phrases are told apart by hashes of 64 bits.

Texts are lower-cased (A-Z only) and cut into pieces at ``.,;:!?`` and line breaks, and pieces
into words at spaces and tabs. Everything is counted for each language; a null
language is ``und``. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxtally.llm.chunk_dedup import filter_of, in_filter
from dxtally.llm.staging import stage
from dxtally.llm.text_arrays import Texts, byte_table, map_texts, mix
from dxtally.operators.layout import top_per_group

#: Occurrences that make a phrase frequent, words of the longest phrase, and phrases reported for each language.
LEAST, LONGEST, BEST = 30, 4, 2000
#: A phrase goes if a longer one around it has this percentage of its occurrences.
INSIDE_PERCENT = 80

_PIECE_ENDS = byte_table([*b".,;:!?", *range(0x0A, 0x0E)])
_IN_WORD = ~_PIECE_ENDS & ~byte_table([0x20, 0x09])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

#: Occurrences in a few pieces of text: their keys, and how far each is from the one before (2: not adjacent).
_RELATION = "keys binary, steps binary"
ROW_WORDS = 128


def _words(batch: pa.RecordBatch) -> tuple[Texts, np.ndarray, pa.DictionaryArray]:
    """The words of a run of texts, their keys, and the texts' languages."""
    texts = Texts(batch.column("_text"), _IN_WORD)
    languages = batch.column("_lang").dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(v.encode(), digest_size=8).digest()) for v in languages.dictionary.to_pylist()], np.uint64)
    owner = texts.owner
    keys = texts.words(lower=True)
    if len(keys):
        keys = mix(keys + salts[languages.indices.to_numpy()[owner]])
    return texts, keys, languages


def _strings(texts: Texts, at: np.ndarray) -> pa.Array:
    """The given words in lower case."""
    start, size = texts.start[at], texts.end[at] - texts.start[at]
    ends = np.append(0, np.cumsum(size))
    data = _LOWER[texts.data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]]
    return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _word_counts(rows: DataFrame) -> DataFrame:
    """``lang, key, word, n`` for each word; the row of a language without a word counts all its words."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, keys, languages = _words(batch)
        key, at, n = np.unique(keys, return_index=True, return_counts=True)
        owner = languages.indices.to_numpy()
        every = np.bincount(owner, texts.counts, len(languages.dictionary)).astype(np.int64)
        lang = pa.concat_arrays([languages.dictionary.take(pa.array(owner[texts.owner[at]])), languages.dictionary])
        word = pa.concat_arrays([_strings(texts, at).cast(pa.string()), pa.nulls(len(every), pa.string())])
        return pa.RecordBatch.from_arrays(
            [lang, pa.array(np.append(key, np.zeros(len(every), np.uint64)).view(np.int64)), word, pa.array(np.append(n, every))],
            ["lang", "key", "word", "n"],
        )

    found = map_texts(rows, "_text", "lang string, key bigint, word string, n bigint", work)
    return found.groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def _kept(keys: np.ndarray, steps: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.RecordBatch:
    """A relation's rows, which begin at ``first``, with only the occurrences to keep."""
    at = np.flatnonzero(keep)
    place = np.cumsum(steps, dtype=np.int64)[at]
    steps = np.minimum(np.diff(place, prepend=-1), 2).astype(np.uint8)
    ends = np.append(0, np.cumsum(keep))[first]
    ends = np.append(ends[:-1][np.diff(ends) > 0], len(at))
    columns = [
        pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(x)])
        for x in (keys[at], steps)
    ]
    return pa.RecordBatch.from_arrays(columns, ["keys", "steps"])


def _frequent_words(rows: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The relation of all occurrences of frequent words."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, keys, _ = _words(batch)
        ends = np.append(0, np.cumsum(_PIECE_ENDS[texts.data], dtype=np.int32))
        opens = np.ones(len(keys), bool)
        opens[1:] = (ends[texts.start[1:]] > ends[texts.end[:-1]]) | (texts.owner[1:] != texts.owner[:-1])
        begins = np.flatnonzero(opens)
        begins = begins[np.unique(begins // ROW_WORDS, return_index=True)[1]]
        return _kept(keys, opens + np.uint8(1), np.append(begins, len(keys)), in_filter(frequent, keys))

    return map_texts(rows, "_text", _RELATION, work)


def _occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and steps of all rows of a relation, and where rows begin."""
    keys, steps = batch.columns
    first = np.frombuffer(steps.buffers()[1], np.int32)[steps.offset : steps.offset + len(steps) + 1]
    keys = np.frombuffer(keys.buffers()[2] or b"", np.uint64)[first[0] : first[-1]]
    steps = np.frombuffer(steps.buffers()[2] or b"", np.uint8)[first[0] : first[-1]].copy()
    first = first - first[0]
    steps[first[:-1]] = 2
    return keys, steps, first


def _longer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of a phrase that overlaps in all but its first and last word with two others."""
    return mix(left * np.uint64(3) + mix(right))


def _joined(keys: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The relation joined with itself on adjacent places: the places of left parts, and the keys of the longer phrases there."""
    at = np.flatnonzero(steps[1:] == 1)
    return at, _longer(keys[at], keys[at + 1])


def _each(relation: DataFrame, schema: str, work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (work(batch) for batch in batches if len(batch))

    return relation.mapInArrow(run, schema)


def _group_counts(relation: DataFrame, least: int) -> DataFrame:
    """``key, left, right, n`` of the frequent phrases one word longer than those of the relation, with both their parts."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, steps, _ = _occurrences(batch)
        at, longer = _joined(keys, steps)
        _, one, n = np.unique(longer, return_index=True, return_counts=True)
        at = at[one]
        return pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), pa.array(keys[at + 1].view(np.int64)), pa.array(n)], ["left", "right", "n"])

    def name(batch: pa.RecordBatch) -> pa.RecordBatch:
        key = _longer(*(batch.column(c).to_numpy().view(np.uint64) for c in ("left", "right")))
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *batch.columns], ["key", *batch.schema.names])

    counts = _each(relation, "left bigint, right bigint, n bigint", count).groupBy("left", "right").agg(F.sum("n").alias("n"))
    return _each(counts.where(F.col("n") >= least), "key bigint, left bigint, right bigint, n bigint", name)


def _frequent_groups(relation: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The relation of the next longer phrases, without the rare ones."""

    def join(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, steps, first = _occurrences(batch)
        at, found = _joined(keys, steps)
        longer, keep = np.zeros(len(keys), np.uint64), np.zeros(len(keys), bool)
        longer[at], keep[at] = found, in_filter(frequent, found)
        return _kept(longer, steps, first, keep)

    return _each(relation, _RELATION, join)


def _named(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases with their words and the counts of all they can be cut into.

    ``heads[j]`` and ``tails[j]`` count the phrase's first j + 1 words and the rest.
    """
    left = shorter.select(*(F.col(c).alias(f"l_{c}") for c in shorter.columns))
    right = shorter.select(*(F.col(c).alias(f"r_{c}") for c in shorter.columns))
    whole = counts.join(left, F.col("left") == F.col("l_key")).join(right, F.col("right") == F.col("r_key"))
    return whole.select(
        "key", F.col("l_lang").alias("lang"), "n",
        F.concat("l_words", F.slice("r_words", -1, 1)).alias("words"),
        F.concat("l_heads", F.array("l_n")).alias("heads"),
        F.concat(F.array("r_n"), "r_tails").alias("tails"),
        F.when(F.size("l_words") > 1, F.array_distinct(F.concat(F.array("left", "right"), "l_inner", "r_inner"))).otherwise(F.col("l_inner")).alias("inner"),
    )


def frequent_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of 2 to ``longest`` words that occur ``least`` times or more, and the number of words of each language."""
    rows = documents.select(F.coalesce(lang, F.lit("und")).alias("_lang"), F.col(text).alias("_text"))
    words = stage(_word_counts(rows).where((F.col("n") >= least) | F.col("word").isNull()), "words")
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))
    none = F.array().cast("array<bigint>")
    known = words.where("word is not null").select("key", "lang", "n", F.array("word").alias("words"), none.alias("heads"), none.alias("tails"), none.alias("inner"))
    relation = stage(_frequent_words(rows, filter_of(known.withColumnRenamed("key", "digest"))), "occurrences")
    phrases = None
    for size in range(2, longest + 1):
        counts = stage(_group_counts(relation, least), "groups")
        known = stage(_named(counts, known), "phrases")
        phrases = known if phrases is None else phrases.union(known)
        if size < longest:
            relation = stage(_frequent_groups(relation, filter_of(counts.withColumnRenamed("key", "digest"))), "occurrences")
    return phrases, totals


def mine_collocations(
    documents: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST, best: int = BEST
) -> DataFrame:
    """Each language's ``best`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with ``a`` occurrences is cut in two where ``score`` = floor(2,000,000 a / (l + r))
    is least (ties: after fewer words), with ``l`` and ``r`` the occurrences of its two parts;
    ``n`` counts the language's words. A phrase is left out if a longer frequent one holds it and
    has ``INSIDE_PERCENT`` of its occurrences. Ranked by score, then occurrences, then phrase.
    """
    phrases, totals = frequent_phrases(documents, text, lang, least, longest)
    around = phrases.select(F.explode("inner").alias("key"), "n").groupBy("key").agg(F.max("n").alias("around"))
    wide = lambda c: F.col(c).cast("decimal(20, 0)")
    alone = phrases.join(around, "key", "left").where(F.col("around").isNull() | (100 * wide("around") < INSIDE_PERCENT * wide("n")))
    cuts = F.expr(
        "array_min(transform(heads, (l, k) -> struct("
        "(cast(n as decimal(20, 0)) * 2000000BD) div (l + tails[k]) as score, k as k, l as l, tails[k] as r)))"
    )
    scored = alone.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), cuts.alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    ranked = top_per_group(scored, [F.desc("score"), F.desc("a"), F.asc("phrase")], best, ["lang"], "rank")
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
