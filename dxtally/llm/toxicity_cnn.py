"""Toxicity scores from a small convolutional network over hashed words.

Words (letters and digits, A-Z as a-z) are hashed to embeddings: each word's is the mean of
one for the whole word and one for its beginning, which inflected forms share. In scripts
without spaces between words each character counts as a word. Filters over one, two and three neighbouring words slide over the whole text, each keeps its largest
answer, and a logistic layer turns the answers into a score between 0 and 1. Its inputs are the words alone.

Every labelled row is trained on. Up to ``sample_rows`` rows are trained in one place.
Of a larger table, that many rows give a first network. Then Spark divides all rows into
parts of about that size, each part trains a copy further, and the copies' changes are
averaged, a word's by the texts that hold it. Afterwards a threshold is calibrated on all
labelled rows for each language, with one for all languages as the fallback.

Null and empty texts are scored as a text of no words. Without labels of both
kinds every score is the share of toxic rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dxtally.llm.text_arrays import ALPHANUMERIC, Texts, free_caches, map_texts, one_per_id, slices

#: Labelled rows that are trained on in one place, about.
SAMPLE_ROWS = 12_000
BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 17, 8, (1, 2, 3), 8
#: Letters of a word's beginning.
STEM = 5
EPOCHS, BATCH, RATE = 4, 32, 0.01
#: What each filter's answer weighs at first.
START = 0.05
#: Empty places behind each text, so that no filter sees two texts.
PAD = max(WIDTHS)
#: Changes are summed as whole multiples of 1 / ``UNIT``, so that the order of tasks doesn't matter.
UNIT = 1 << 20


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets for each word of all texts, each text followed by empty places; and where each text begins."""
    texts = Texts(column, ALPHANUMERIC)
    texts.cut_spaceless()
    first = texts.first + PAD * np.arange(len(texts) + 1)
    places = np.full((first[-1], 2), BUCKETS)
    if len(texts.start):
        hashes = texts.hashes(np.tile(texts.start, 2), np.append(texts.end, texts.beginnings(STEM)), lower=True)
        places[np.arange(len(texts.owner)) + PAD * texts.owner] = (hashes % np.uint64(BUCKETS)).reshape(2, -1).T
    return places, first


@dataclass
class Network:
    """Embeddings (the last row is the empty place), filters by width, and the logistic layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    base: float
    #: The clean and the toxic texts trained on that hold each bucket; all of them hold the empty place.
    held: np.ndarray
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def table(self) -> np.ndarray:
        """All parameters in rows of ``SIZE`` numbers, the embeddings first."""
        rest = np.concatenate([*map(np.ravel, self.filters), self.bias, self.output, [self.base], np.zeros(SIZE - 1)])
        return np.vstack([self.embeddings, rest.reshape(-1, SIZE)]).astype(float)

    def add(self, change: np.ndarray) -> None:
        """Add to all parameters what is given in the form of ``table``."""
        self.embeddings += change[: BUCKETS + 1]
        rest, at = change[BUCKETS + 1 :].ravel(), 0
        for part in (*self.filters, self.bias, self.output):
            part += rest[at : at + part.size].reshape(part.shape)
            at += part.size
        self.base += float(rest[at])

    def meeting(self, held: np.ndarray) -> Network:
        """A copy for texts with these counts: words that the network has not met start from their log odds."""
        embeddings = self.embeddings.copy()
        new = self.held.sum(0) == 0
        embeddings[new, 0] += log_odds(held)[new]
        output = self.output.copy() if self.output.any() else np.full_like(self.output, START)
        return Network(embeddings, [x.copy() for x in self.filters], self.bias.copy(), output, self.base, held)

    def scores(self, places: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The score of each text. Each filter's answer is a sum of two table rows per word."""
        if len(first) < 2:
            return np.zeros(0)
        table = np.hstack([self.embeddings @ (part / 2) for weights in self.filters for part in weights])
        rows, answers, at = np.take(table, places[:, 0], axis=0), [], 0
        rows += np.take(table, places[:, 1], axis=0)
        for width in WIDTHS:
            total = rows[:, at : at + FILTERS].copy()
            for k in range(1, width):
                total[:-k] += rows[k:, at + k * FILTERS : at + (k + 1) * FILTERS]
            answers.append(np.maximum.reduceat(total, first[:-1]))
            at += width * FILTERS
        pooled = np.maximum(np.hstack(answers) + self.bias, 0)
        return 1 / (1 + np.exp(-(pooled @ self.output + self.base).astype(float)))


def count_holders(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How many clean and how many toxic texts hold each bucket."""
    held = np.zeros((2, BUCKETS + 1))
    for words, label in zip(texts, toxic, strict=True):
        held[int(label), np.unique(words)] += 1
    return held


def log_odds(held: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in toxic texts than in clean ones, nearer to 0 for rare ones."""
    clean, toxic = held[:, BUCKETS]
    share = (toxic + 0.5) / (clean + toxic + 1)
    odds = np.log((held[1] + 0.5 * share) / (toxic + 1)) - np.log((held[0] + 0.5 * (1 - share)) / (clean + 1))
    return odds * (held.sum(0) / (held.sum(0) + 10))


def train(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 5) -> Network:
    """Train on texts given as buckets, each with its empty places. Embeddings start from the words' log odds."""
    rng = np.random.default_rng(seed)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    held = count_holders(texts, toxic)
    embeddings = rng.normal(0, 0.05, (BUCKETS + 1, SIZE)).astype(np.float32)
    embeddings[:, 0] += log_odds(held)
    embeddings[BUCKETS] = 0
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, 0] += 0.5
    n = FILTERS * len(WIDTHS)
    net = Network(embeddings, filters, np.zeros(n, np.float32), np.full(n, START, np.float32), float(np.log(share / (1 - share))), held)
    if toxic.all() or not toxic.any():
        net.output[:] = 0
        return net
    descend(net, texts, toxic, rng)
    return net


def descend(net: Network, texts: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> None:
    """Train a network further, in place."""
    parts = [net.embeddings, *net.filters, net.bias, net.output]
    squares = [np.full_like(p, 1e-4) for p in parts]
    base_square = 1e-4
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            steps = [np.zeros_like(p) for p in parts[1:]]
            touched, moves, base_step = [], [], 0.0
            for row in rows:
                words = texts[row]
                seen, best, answers = (net.embeddings[words[:, 0]] + net.embeddings[words[:, 1]]) / 2, [], []
                for width, weights in zip(WIDTHS, net.filters, strict=True):
                    total = seen @ weights[0]
                    for k in range(1, width):
                        total[:-k] += seen[k:] @ weights[k]
                    best.append(total.argmax(0))
                    answers.append(total[best[-1], np.arange(FILTERS)])
                pooled = np.maximum(np.concatenate(answers) + net.bias, 0)
                error = 1 / (1 + np.exp(-(pooled @ net.output + net.base))) - toxic[row]
                steps[-1] += error * pooled
                base_step += error
                back = error * net.output * (pooled > 0)
                steps[-2] += back
                for j, width in enumerate(WIDTHS):
                    own = back[j * FILTERS : (j + 1) * FILTERS]
                    for k in range(width):
                        place = np.minimum(best[j] + k, len(words) - 1)
                        steps[j][k] += (seen[place] * own[:, None]).T
                        move = net.filters[j][k].T * own[:, None] / 2
                        touched += words[place, 0], words[place, 1]
                        moves += move, move
            bucket, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            move = np.zeros((len(bucket), SIZE), np.float32)
            np.add.at(move, inverse, np.concatenate(moves))
            move[bucket == BUCKETS] = 0
            squares[0][bucket] += move**2
            net.embeddings[bucket] -= RATE * 5 * move / np.sqrt(squares[0][bucket])
            for part, square, step in zip(parts[1:], squares[1:], steps, strict=True):
                square += step**2
                part -= RATE * step / np.sqrt(square)
            base_square += base_step**2
            net.base -= RATE * 5 * base_step / np.sqrt(base_square)


def best_threshold(scores: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> float:
    """The score from which flagging a row gives the best F1; each score stands for some rows, some of them toxic."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum(rows[order]) + toxic.sum())
    return float(scores[order][np.argmax(f1)])


def calibrate(net: Network, languages: np.ndarray, scores: np.ndarray, toxic: np.ndarray, rows: np.ndarray, language_rows: int) -> None:
    """Set the thresholds: one for all rows, and one for each language with enough rows and both labels."""
    if 0 < toxic.sum() < rows.sum():
        net.thresholds[None] = best_threshold(scores, toxic, rows)
        for name in {x for x in languages if x is not None}:
            own = languages == name
            if rows[own].sum() >= language_rows and 0 < toxic[own].sum() < rows[own].sum():
                net.thresholds[name] = best_threshold(scores[own], toxic[own], rows[own])


def train_in_parts(net: Network, labelled: DataFrame) -> Network:
    """Train copies of a network further, one on each partition of ``_id, _text, _toxic``, and average their changes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_caches()
        texts, toxic = [], []
        for batch in batches:
            for part in slices(batch, "_text"):
                places, first = word_buckets(part.column("_text"))
                texts += np.split(places.astype(np.int32), first[1:-1])
                toxic.append(part.column("_toxic").to_numpy() > 0)
        if not texts:
            return
        toxic = np.concatenate(toxic)
        own = net.meeting(count_holders(texts, toxic))
        before = own.table()
        descend(own, texts, toxic, np.random.default_rng(5))
        change = own.table() - before
        held = np.hstack([own.held, np.repeat(own.held[:, BUCKETS:], len(change) - BUCKETS - 1, axis=1)]).astype(np.int64)
        row = np.flatnonzero(held.sum(0))
        moves = np.rint(change[row] * held.sum(0)[row, None] * UNIT).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, *held[:, row], *moves.T)], ["row", *names])

    names = ["clean", "toxic", *(f"move{k}" for k in range(SIZE))]
    changes = labelled.mapInArrow(work, ", ".join(f"{n} bigint" for n in ("row", *names)))
    found = changes.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    if not len(found):
        return net
    total = np.zeros((len(net.table()), len(names)))
    total[found["row"].to_numpy()] = np.column_stack([found[n].to_numpy() for n in names])
    whole = net.meeting(total[: BUCKETS + 1, :2].T)
    whole.add(total[:, 2:] / np.maximum(total[:, :2].sum(1, keepdims=True), 1) / UNIT)
    clean, toxic = whole.held[:, BUCKETS]
    if not clean or not toxic:
        whole.output[:], whole.base = 0, float(np.log((toxic + 0.5) / (clean + 0.5)))
    return whole


def calibrate_on_all(net: Network, rows: DataFrame, marks: DataFrame, language_rows: int) -> None:
    """Set the thresholds from the scores of all labelled rows, one for each id.

    Scores whose log odds agree to about 0.01 are counted together; the lowest of them is a possible threshold.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(net.scores(*word_buckets(batch.column("_text"))))], [*kept, "_score"])

    kept = ["_id", "_lang", "_hash"]
    id_type = rows.schema["_id"].dataType.simpleString()
    scored = map_texts(rows.withColumn("_hash", F.xxhash64("_text")), "_text", f"_id {id_type}, _lang string, _hash bigint, _score double", work)
    least = F.min(F.struct("_hash", "_score", "_lang", "_toxic")).alias("_row")
    scored = scored.join(marks, "_id").groupBy("_id").agg(least).select("_row.*")
    bin_ = F.round(100 * (F.log(F.col("_score") + 1e-12) - F.log(1 - F.col("_score") + 1e-12))).cast("int")
    sums = F.min("_score").alias("_score"), F.sum("_n").alias("_n"), F.sum("_toxic").alias("_toxic")
    counted = scored.select("_lang", bin_.alias("_bin"), "_score", F.lit(1).alias("_n"), (F.col("_toxic") > 0).cast("int").alias("_toxic")).groupBy("_lang", "_bin").agg(*sums)
    # Languages with few rows get no threshold of their own and are counted together.
    enough = F.sum("_n").over(Window.partitionBy("_lang")) >= language_rows
    found = counted.withColumn("_lang", F.when(enough, F.col("_lang"))).groupBy("_lang", "_bin").agg(*sums).toArrow()
    calibrate(net, np.array(found["_lang"].to_pylist(), object), *(found[n].to_numpy() for n in ("_score", "_toxic", "_n")), language_rows)


def fit_network(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    language: str = "lang", sample_rows: int = SAMPLE_ROWS, language_rows: int = 100,
) -> Network:
    """Train on all labelled rows, one for each id. The first network takes the ``sample_rows`` with the smallest hash of the id.

    A language gets a threshold of its own from ``language_rows`` rows on, if they have both labels.
    """
    marks = (
        labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("_toxic"))
    )
    chosen = marks.orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    rows = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"), F.col(language).alias("_lang"))

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        places, first = word_buckets(batch.column("_text"))
        words = pa.ListArray.from_arrays(pa.array((2 * first).astype(np.int32)), pa.array(places.astype(np.int32).ravel()))
        return pa.RecordBatch.from_arrays([batch.column("_id").cast(pa.string()), batch.column("_lang"), pa.array(batch.column("_toxic").to_numpy() > 0), words], ["id", "lang", "toxic", "words"])

    found = map_texts(one_per_id(rows.join(F.broadcast(chosen), "_id"), "_id", "_text"), "_text", "id string, lang string, toxic boolean, words array<int>", hashed).toArrow()
    found = found.sort_by("id")  # training must not depend on the order in which tasks end
    texts, toxic = [x.values.to_numpy().reshape(-1, 2) for x in found["words"]], found["toxic"].to_numpy()
    net = train(texts, toxic)
    parts = -(-marks.count() // sample_rows)
    if parts > 1:
        labelled = rows.repartition(parts, "_id").join(marks.repartition(parts, "_id"), "_id")
        net = train_in_parts(net, one_per_id(labelled, "_id", "_text").sortWithinPartitions("_id"))
        calibrate_on_all(net, rows, marks, language_rows)
    elif len(texts):
        # Some hundred texts at a time: each call first builds a table over all embeddings.
        groups = [texts[k : k + 200] for k in range(0, len(texts), 200)]
        scores = np.concatenate([net.scores(np.concatenate(x), np.cumsum([0, *map(len, x)])) for x in groups])
        calibrate(net, np.array(found["lang"].to_pylist(), object), scores, toxic, np.ones(len(toxic), int), language_rows)
    return net


def score_toxicity(documents: DataFrame, net: Network, doc_id: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Per row: ``doc_id, score``, the ``threshold`` of its language, and ``flagged``."""
    id_type = documents.schema[doc_id].dataType.simpleString()
    fallback = net.thresholds.get(None, 1.0)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = net.scores(*word_buckets(batch.column("_text")))
        limits = np.array([net.thresholds.get(x, fallback) for x in batch.column("_lang").to_pylist()])
        return pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (scores, limits, scores >= limits))], ["id", "score", "threshold", "flagged"])

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("_text"), F.col(language).alias("_lang"))
    return map_texts(rows, "_text", f"id {id_type}, score double, threshold double, flagged boolean", work).withColumnRenamed("id", doc_id)
