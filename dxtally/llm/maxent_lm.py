"""A hashed maximum-entropy language model over words, trained and applied by Spark.

The probability of a word is factored: first its class given the words before, then
the word within its class. The class comes from a softmax over hashed features: the
last word, the two before it on their own (skips), and the last two together. The
most frequent words are classes of their own, other words share a class by their
ending, so new words have one too. Within a class, words are as probable as they are
frequent, with 0.1 added to each count and one place for unknown words.

Counts cover every training text. Training goes in rounds: each task follows the
gradient through its texts, and the weights are averaged by the number of tokens.
Only the ``FREQUENT`` most frequent words are sent to all tasks. Rarer words meet
their counts in a join.

Words are separated by ASCII white space, with A-Z as a-z. Every text, also a null
or empty one, ends in one more token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dxtally.llm.staging import stage
from dxtally.llm.text_arrays import Texts, map_texts, slices

FREQUENT = 1 << 16
#: Words with a class of their own (the end of a text is the first), and classes by ending.
OWN_CLASSES, ENDINGS = 32, 32
#: Contexts that features tell apart: frequent words, shapes of other words, and the beginning.
CONTEXT_WORDS, SHAPES, PAIRS = 1024, 1024, 4096
CLASSES, CONTEXTS = OWN_CLASSES + ENDINGS, CONTEXT_WORDS + SHAPES + 1
ROUNDS, BATCH, RATE, SMOOTH = 2, 2048, 0.1, 0.1
#: Rows of a run that numpy adds up one after another; it adds longer runs in another order.
SHORT = 8
END = 1


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the shape (from its last three bytes) of every token, and where each text begins."""
    texts = Texts(column)
    first = texts.first + np.arange(len(texts) + 1)
    word, shape = np.full(first[-1], END, np.int64), np.zeros(first[-1], np.int64)
    place = np.arange(len(texts.owner)) + texts.owner
    # One call, since it reads all bytes however many ranges it is given.
    starts = np.append(texts.start, np.maximum(texts.start, texts.end - 3))
    whole, ending = np.split(texts.hashes(starts, np.tile(texts.end, 2), lower=True), 2)
    word[place], shape[place] = whole.view(np.int64), ending % np.uint64(SHAPES)
    return word, shape, first


@dataclass
class Model:
    """``words`` are the frequent ones, sorted by hash, with their counts and ranks."""

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    in_class: np.ndarray  # what a class takes from the log of its words' counts
    total: int
    vocabulary: int
    weights: np.ndarray

    def look_up(self, word: np.ndarray, shape: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The count of each frequent word (else 0), its class, and its value as a context."""
        if not len(self.words):
            return np.zeros(len(word)), np.where(word == END, 0, OWN_CLASSES + shape % ENDINGS), CONTEXT_WORDS + shape
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        known = self.words[at] == word
        rank = np.where(known, self.ranks[at], FREQUENT)
        return np.where(known, self.counts[at], 0), np.where(rank < OWN_CLASSES, rank, OWN_CLASSES + shape % ENDINGS), np.where(rank < CONTEXT_WORDS, rank, CONTEXT_WORDS + shape)

    @staticmethod
    def features(context: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Four rows of weights for each token, from the words before it in its text."""
        place = np.arange(len(context)) - np.repeat(first[:-1], np.diff(first))
        last, second, third = (np.where(place >= k, np.roll(context, k), CONTEXTS - 1) for k in (1, 2, 3))
        pair = (last * 2654435761 + second * 40503) % 4294967291 % PAIRS
        return np.stack([last, CONTEXTS + second, 2 * CONTEXTS + third, 3 * CONTEXTS + pair])


def _probabilities(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The probability of every class at each token."""
    total = np.take(weights, rows[0], axis=0)
    for own in rows[1:]:
        total += np.take(weights, own, axis=0)
    total += weights[-1]
    total -= total.max(1, keepdims=True)
    np.exp(total, out=total)
    total /= total.sum(1, keepdims=True)
    return total


def sum_runs(values: np.ndarray, rows: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """What ``np.add.reduceat(values[rows], opens)`` gives, to the last bit, but faster for many short runs.

    All short runs take their next row at once; the first row of each is added last.
    """
    size = np.diff(opens, append=len(rows))
    order = np.argsort(-np.minimum(size, SHORT + 1).astype(np.int8), kind="stable")
    at, longer = opens[order], len(opens) - np.cumsum(np.bincount(np.minimum(size, SHORT + 1), minlength=SHORT + 2))
    long, more = longer[SHORT], longer[1]
    found = np.empty((len(opens), values.shape[1]), values.dtype)
    total = np.take(values, rows[at[long:]], axis=0)
    if more > long:
        rest = np.take(values, rows[at[long:more] + 1], axis=0)
        for k in range(2, SHORT):
            rest[: longer[k] - long] += np.take(values, rows[at[long : longer[k]] + k], axis=0)
        total[: more - long] += rest
    found[order[long:]] = total
    if long:
        whole = np.take(values, rows[np.repeat(size > SHORT, size)], axis=0)
        own = size[order[:long]]
        found[order[:long]] = np.add.reduceat(whole, np.cumsum(own) - own, axis=0)
    return found


def follow_gradient(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """Move the weights along the gradient of the classes' log probability, a batch of tokens at a time."""
    for at in range(0, len(classes), BATCH):
        own, truth = rows[:, at : at + BATCH], classes[at : at + BATCH]
        error = _probabilities(weights, own)
        error[np.arange(len(truth)), truth] -= 1
        # The features of a token have rows of their own, so all are followed at once.
        row = own.ravel().astype(np.uint16)  # 16 bits hold every row and sort fastest
        order = np.argsort(row, kind="stable")
        row = row[order]
        opens = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        touched, step = row[opens], sum_runs(error, order % len(truth), opens)
        square = np.take(squares, touched, axis=0)
        square += step**2
        squares[touched] = square
        step *= RATE
        step /= np.sqrt(square, out=square)
        weights[touched] = np.take(weights, touched, axis=0) - step
        step = error.sum(0)
        squares[-1] += step**2
        weights[-1] -= RATE * step / np.sqrt(squares[-1])


def word_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word, shape, n`` over all texts. Each task adds up its own words before the shuffle."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def added() -> pa.Table:
            found = pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("shape", "min"), ("n", "sum")])
            return found.select(["word", "shape_min", "n_sum"]).rename_columns(["word", "shape", "n"])

        for batch in batches:
            for part in slices(batch, text):
                word, shape, _ = tokens(part.column(text))
                held.append(pa.table({"word": word, "shape": shape, "n": np.ones(len(word), np.int64)}))
                size += len(word)
                if size > 2_000_000:
                    held = [added()]
                    size = len(held[0])
                    if size > 1_000_000:
                        yield from held[0].to_batches()
                        held, size = [], 0
        if held:
            yield from added().to_batches()

    rows = documents.select(text).mapInArrow(work, "word bigint, shape bigint, n bigint")
    return rows.groupBy("word").agg(F.min("shape").alias("shape"), F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> pa.Table:
    """The most frequent words, ``FREQUENT`` at most: all whose count is above a limit taken from a histogram."""
    step = F.floor(8 * F.log2("n")).cast("int")
    levels = sorted(counts.groupBy(step.alias("level")).count().collect(), reverse=True)
    held, limit = 0, None
    for level, size in levels:
        held += size
        if held > FREQUENT:
            break
        limit = level
    return counts.where(step >= limit if limit is not None else F.lit(False)).toArrow()


def _averaged(trained: DataFrame) -> np.ndarray | None:
    """The mean of the tasks' weights by tokens, added up in two steps so that few reach the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = None, 0
        for batch in batches:
            for weights, size in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                own = np.frombuffer(weights.as_buffer(), np.float32) * np.float32(size)
                total, n = own if total is None else total + own, n + size
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([(total / n).astype(np.float32).tobytes()], pa.binary()), pa.array([n])], ["weights", "n"])

    rows = trained.repartition(8).mapInArrow(add, "weights binary, n bigint").collect()
    n = sum(r.n for r in rows)
    return sum(np.frombuffer(r.weights, np.float32) * (r.n / n) for r in rows).reshape(-1, CLASSES).astype(np.float32) if n else None


def fit_model(documents: DataFrame, text: str = "text") -> tuple[Model, DataFrame]:
    """The model of the given texts, and the counts of all their words."""
    counts = stage(word_counts(documents, text), "word-counts")
    top = _frequent(counts)
    words, n, shape = (top[c].to_numpy() for c in ("word", "n", "shape"))
    ranks = np.empty(len(words), np.int64)
    ranks[np.lexsort((words, -n, words != END))] = np.arange(len(words))
    if END not in words:
        ranks += 1
    sums = np.zeros((2, CLASSES))
    for ending, size, vocabulary in counts.where(F.col("word") != END).groupBy(F.col("shape") % ENDINGS).agg(F.sum("n"), F.count("*")).collect():
        sums[:, OWN_CLASSES + ending] = size, vocabulary
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    own = ranks < OWN_CLASSES
    sums[0, ranks[own]], sums[1, ranks[own]] = n[own], 1
    moved = own & (words != END)
    np.subtract.at(sums[0], OWN_CLASSES + shape[moved] % ENDINGS, n[moved])
    np.subtract.at(sums[1], OWN_CLASSES + shape[moved] % ENDINGS, 1)
    weights = np.zeros((3 * CONTEXTS + PAIRS + 1, CLASSES), np.float32)
    weights[-1] = np.log((sums[0] + 1) / (sums[0] + 1).sum())
    order = np.argsort(words)
    model = Model(words[order], n[order], ranks[order], np.log10(sums[0] + SMOOTH * (sums[1] + 1)), int(total), int(vocabulary), weights)
    for turn in range(ROUNDS):

        def work(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            weights, squares, n = model.weights.copy(), np.full_like(model.weights, 1.0), 0
            for batch in batches:
                for part in slices(batch, text):
                    word, shape, first = tokens(part.column(text))
                    _, classes, context = model.look_up(word, shape)
                    follow_gradient(weights, squares, model.features(context, first), classes)
                    n += len(word)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([n])], ["weights", "n"])

        share = documents.select(text).where(F.pmod(F.xxhash64(text), F.lit(ROUNDS)) == turn)
        found = _averaged(share.mapInArrow(work, "weights binary, n bigint"))
        if found is not None:
            model.weights = found
    return model, counts


def score_texts(documents: DataFrame, model: Model, counts: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    Both scores are log10 probabilities: by the words' smoothed shares alone, and by the model.
    """
    id_type = documents.schema[doc_id].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        word, shape, first = tokens(batch.column("_text"))
        count, classes, context = model.look_up(word, shape)
        rows = model.features(context, first)
        gain = np.empty(len(word))
        for at in range(0, len(word), BATCH):
            own = classes[at : at + BATCH]
            gain[at : at + BATCH] = _probabilities(model.weights, rows[:, at : at + BATCH])[np.arange(len(own)), own]
        gain = np.log10(np.maximum(gain, 1e-30)) - model.in_class[classes]
        known, starts = count > 0, first[:-1]
        rare = np.append(0, np.cumsum(~known))[first]
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(first)), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
             pa.array(np.add.reduceat(np.where(known, np.log10(count + SMOOTH), 0), starts)), pa.array(np.add.reduceat(gain, starts)),
             pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(word[~known]))],
            ["id", "n_tokens", "n_known", "counted", "gain", "rare"],
        )

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("_text"))
    schema = f"id {id_type}, n_tokens bigint, n_known bigint, counted double, gain double, rare array<bigint>"
    scored = stage(map_texts(rows, "_text", schema, work).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("rest"))
    whole: Column = F.col("counted") + F.coalesce("rest", F.lit(0.0))
    each = float(np.log10(model.total + SMOOTH * (model.vocabulary + 1)))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(doc_id), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), (whole - F.col("n_tokens") * each).alias("base_score"), (whole + F.col("gain")).alias("score"),
    )
