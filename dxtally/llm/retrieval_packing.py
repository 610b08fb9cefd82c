"""Pack documents into training sequences, related ones together.

First the whole corpus is put in an order in which related documents stand near each
other. Each document's key is the tokens that come first in some fixed random orders;
rare tokens tend to come early there, and those that one document alone holds come last.
So two documents are the more likely to share a key the more of their rare tokens they
share, wherever they were stored. Spark sorts the documents by key. A key with very many
documents spreads over several tasks.

The sorted documents are taken in shards of about ``SHARD_TOKENS`` tokens, each with an
inverted index. A sequence begins with a seed document; the postings of all its tokens give
the BM25 scores of the shard's unused documents, and the best ones fill the sequence. A document that is too long for the room left is cut,
and its rest is the next seed. So only a shard's last sequence may be short.

Every document gives its ids and ``end_id``; null and empty texts give ``end_id``
alone. Every id lies in exactly one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxtally.llm.staging import stage
from dxtally.llm.text_arrays import free_caches, slices
from dxtally.llm.token_encoding import encoder

WINDOW = 2048
#: Tokens that are indexed and packed together, which bounds a task's memory.
SHARD_TOKENS = 1 << 20
#: Shards that a task packs one after another, on average.
TASK_SHARDS = 4
#: Documents drawn for each task to find the borders between tasks, and the most drawn for all.
TASK_SAMPLES, MOST_SAMPLES = 100, 1_000_000
#: Random orders of the tokens; each gives a document's key one more token of ``ORDER_BITS`` bits.
ORDERS, ORDER_BITS = 3, 21
#: The parameters of BM25.
K1, B = 1.2, 0.75


def _distinct(document: np.ndarray) -> np.ndarray:
    """The different tokens of a document in order; it has one at least."""
    token = np.sort(document)  # far fewer than the vocabulary, and 16 bits sort fast
    return token[np.append(True, token[1:] != token[:-1])]


class Bm25Index:
    """An inverted index of a shard: the documents that hold each token, and what it adds to their scores."""

    def __init__(self, documents: list[np.ndarray]):
        size = np.array([len(x) for x in documents])
        holder = np.repeat(np.arange(len(documents), dtype=np.uint64), size)
        postings, count = np.unique(np.concatenate(documents).astype(np.uint64) << np.uint64(32) | holder, return_counts=True)
        token, self.document = (postings >> np.uint64(32)).astype(np.int64), (postings & np.uint64(0xFFFFFFFF)).astype(np.int64)
        held = np.bincount(token)
        idf = np.log1p((len(documents) - held + 0.5) / (held + 0.5))
        self.weight = idf[token] * count * (K1 + 1) / (count + K1 * (1 - B + B * size[self.document] / size.mean()))
        #: The postings of token t are those from ``first[t]`` up to ``first[t + 1]``.
        self.first = np.append(0, np.cumsum(held))
        self.listed = len(documents)

    def _forget(self, used: np.ndarray) -> None:
        """Take the documents that are used by now out of the postings."""
        kept = ~used[self.document]
        self.first = np.append(0, np.cumsum(kept))[self.first]
        self.document, self.weight = self.document[kept], self.weight[kept]

    def neighbours(self, document: np.ndarray, used: np.ndarray, most: int) -> np.ndarray:
        """The unused documents that share a token with this one, best first, ``most`` at most."""
        free = len(used) - np.count_nonzero(used)
        if free < 0.8 * self.listed:
            self._forget(used)
            self.listed = free
        token = _distinct(document).astype(np.int64)
        size = self.first[token + 1] - self.first[token]
        postings = np.repeat(self.first[token + 1] - np.cumsum(size), size)
        postings += np.arange(len(postings))
        score = np.bincount(np.take(self.document, postings), np.take(self.weight, postings), len(used))
        score[used] = 0
        best = np.flatnonzero(score)
        if most < len(best):
            best = best[np.argpartition(-score[best], most)[:most]]
        return best[np.lexsort((best, -score[best]))]


def pack(documents: list[np.ndarray], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces as document, start in it, length, sequence, and offset there."""
    index, used = Bm25Index(documents), np.zeros(len(documents), bool)
    pieces, sequence, room = [], 0, window

    def place(k: int) -> None:
        nonlocal sequence, room
        used[k], start, size = True, 0, len(documents[k])
        while start < size:
            if not room:
                sequence, room = sequence + 1, window
            length = min(room, size - start)
            pieces.append((k, start, length, sequence, window - room))
            start, room = start + length, room - length

    for seed in range(len(documents)):
        while not used[seed]:
            # The rest of a document that was cut is the seed of the sequence that it began.
            begun = pieces[-1][0] if pieces and room else seed
            if begun == seed:
                place(seed)
                if not room:
                    continue
            now = sequence
            # Each document fills one place at least, so no more than the free places can be needed.
            for k in index.neighbours(documents[begun], used, room):
                if sequence != now or not room:
                    break
                place(int(k))
            if begun != seed and sequence == now and room and not used[seed]:
                place(seed)
    return pieces


def _arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The ids of each document, which are stored in 16 or 32 bits."""
    return [np.frombuffer(body.as_buffer(), f"u{len(body.as_buffer()) // n}") for body, n in zip(batch.column("ids"), batch.column("size").to_pylist(), strict=True)]


def encode(rows: DataFrame, tokenizer: str, end_id: int, id_type: str) -> DataFrame:
    """``id, place, size, ids`` of the rows' ``id, _text``; the place tells rows apart that share an id."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        place = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "_text"):
                ids, first = own.encode(part.column("_text"), end_id)
                bodies = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((first * own.kind.itemsize).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(place + np.arange(len(part))), pa.array(np.diff(first)), bodies], ["id", "place", "size", "ids"])
                place += len(part)

    return rows.mapInArrow(work, f"id {id_type}, place bigint, size bigint, ids binary")


def token_orders(encoded: DataFrame, documents: int) -> np.ndarray:
    """The place of each token in each random order. A token's chance to be early grows with its rarity."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_caches()
        total = np.zeros(0, np.int64)
        for batch in batches:
            if len(batch):
                held = np.bincount(np.concatenate([_distinct(x) for x in _arrays(batch)]), minlength=len(total))
                held[: len(total)] += total
                total = held
        token = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(total[token])], ["token", "n"])

    found = encoded.select("size", "ids").mapInArrow(work, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    token, n = found["token"].to_numpy(), found["n"].to_numpy()
    held = np.zeros(token.max(initial=0) + 1)
    held[token] = n
    weight = np.where(held > 1, np.log1p((documents - held + 0.5) / (held + 0.5)), 1e-9)
    race = np.random.default_rng(7).exponential(size=(ORDERS, len(held))) / weight
    return race.argsort(axis=1).argsort(axis=1).astype(np.int32)


def _sortable(key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Each pair of numbers, none negative, as 16 bytes that sort as the pairs do."""
    return np.column_stack([key, place]).astype(">i8").view("S16").ravel()


def related_together(encoded: DataFrame) -> DataFrame:
    """The encoded documents of the whole corpus, sorted so that related ones are near each other.

    Each task gets about as many tokens as any other. The borders between tasks come from a
    sample in which long documents weigh more; they decide where a document is packed, never whether.
    """
    documents, tokens = encoded.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    orders = token_orders(encoded, documents)
    tasks = -(-tokens // (TASK_SHARDS * SHARD_TOKENS)) or 1

    def keys(batch: pa.RecordBatch) -> np.ndarray:
        ids, key = _arrays(batch), np.zeros(len(batch), np.int64)
        first = np.cumsum([0, *map(len, ids[:-1])])
        whole = np.concatenate(ids)
        for order in orders:
            key = key << ORDER_BITS | np.minimum.reduceat(order[whole], first)
        return key

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(keys(batch)), batch.column("place"), batch.column("weight")], ["key", "place", "weight"])

    borders = np.zeros(0, "S16")
    if tasks > 1:
        weight = F.col("size") * (min(TASK_SAMPLES * tasks, MOST_SAMPLES) / tokens)
        drawn = encoded.withColumn("weight", F.greatest(weight, F.lit(1.0))).where(F.rand(7) < weight)
        drawn = drawn.mapInArrow(sample, "key bigint, place bigint, weight double").toArrow().sort_by([("key", "ascending"), ("place", "ascending")])
        total = np.cumsum(drawn["weight"].to_numpy())
        cuts = np.searchsorted(total, total[-1:] * np.arange(1, tasks) / tasks) if len(total) else []
        borders = _sortable(drawn["key"].to_numpy()[cuts], drawn["place"].to_numpy()[cuts]) if len(cuts) else borders

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                key = keys(batch)
                task = np.searchsorted(borders, _sortable(key, batch.column("place").to_numpy())).astype(np.int32)
                yield batch.append_column("key", pa.array(key)).append_column("task", pa.array(task))

    kinds = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in encoded.schema)
    keyed = encoded.mapInArrow(work, f"{kinds}, key bigint, task int")
    return keyed.repartitionById(tasks, "task").sortWithinPartitions("key", "place")


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset`` and its ``ids``.

    ``ids`` holds 32-bit little-endian integers.
    """
    id_type = documents.schema[doc_id].dataType.simpleString()
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def packed(ids: list, documents: list[np.ndarray], first: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        pieces = pack(documents, window)
        for at in range(0, len(pieces), 2000):
            k, start, length, sequence, offset = np.array(pieces[at : at + 2000]).T
            bodies = [documents[i][a : a + n].astype("<u4").tobytes() for i, a, n in zip(k, start, length, strict=True)]
            sizes = np.array([len(documents[i]) for i in k])
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in k], kind), *map(pa.array, (start, length, sizes, sequence + first, offset)), pa.array(bodies, pa.binary())], names
            )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_caches()
        first, ids, held, tokens = TaskContext.get().partitionId() << 32, [], [], 0
        kind = None
        for batch in batches:
            kind = batch.column("id").type
            for name, own in zip(batch.column("id").to_pylist(), _arrays(batch), strict=True):
                ids.append(name)
                held.append(own)
                tokens += len(own)
                if tokens >= SHARD_TOKENS:
                    yield from packed(ids, held, first, kind)
                    first += -(-tokens // window)
                    ids, held, tokens = [], [], 0
        if held:
            yield from packed(ids, held, first, kind)

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("_text"))
    encoded = stage(encode(rows, tokenizer, end_id, id_type), "encoded")
    schema = f"id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return related_together(encoded).mapInArrow(work, schema).withColumnRenamed("id", doc_id)
