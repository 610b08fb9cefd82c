"""Near-duplicate documents by circulant MinHash.

A document's set holds the hashes of its distinct runs of ``shingle`` words.
Two permutations give all coordinates of its signature: the first scatters the
set over a circle of 2^32 places, the second ranks the places, and coordinate k
is the least rank after the circle has turned by k places. Bands of coordinates
put similar documents into common buckets, and the exact Jaccard similarity of
the full sets decides on each link.

Texts with equal sets form a class that is represented by its smallest id, so
copies cost one comparison in all. Within a bucket every member is compared with
the bucket's smallest id first. Only where that leaves a bucket in several
components are the remaining pairs of different components compared, in blocks
that are spread over the tasks, so no group of any size meets in one task.

Words are separated by ASCII white space, with A-Z as a-z. A text with fewer
words than a shingle is one shingle. Null texts and texts without words have an
empty set and are linked with nothing. Rows with the same id count as one
document in links; a row without an id is kept and has no component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxtally.llm.components import connected_components
from dxtally.llm.staging import stage
from dxtally.llm.text_arrays import Texts, map_texts, mix, windows

#: Bands and coordinates in each: a pair at a similarity of 0.8 is missed about once in 200,000 times.
BANDS, BAND_ROWS = 40, 6
SHINGLE, PERCENT = 5, 80
#: Shingles and documents in one side of a block of comparisons, which bound its memory.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1 << 17, 1 << 11


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as 48-bit hashes, and where each text's begin; sorted within a text."""
    texts = Texts(column)
    words, counts = texts.words(lower=True), texts.counts
    value, at = windows(words, texts.first, size)
    owner = texts.owner[at]
    for short in range(1, size):
        few = np.flatnonzero(counts == short)
        if len(few):
            whole, _ = windows(words[np.isin(texts.owner, few)], np.arange(len(few) + 1) * short, short)
            value, owner = np.append(value, whole), np.append(owner, few)
    # With the text in the upper bits one plain sort orders all sets; slices have fewer than 65,536 rows.
    keys = np.unique(owner.astype(np.uint64) << np.uint64(48) | value.astype(np.uint64) >> np.uint64(16))
    first = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), first


def _rank(place: np.ndarray) -> np.ndarray:
    """The second permutation: a bijection of 32-bit integers."""
    x = place ^ (place >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` bucket keys for each set that isn't empty."""
    starts = first[:-1][np.diff(first) > 0]
    keys = np.zeros((len(starts), BANDS), np.uint64)
    if not len(starts):
        return keys
    place = (mix(values) >> np.uint64(32)).astype(np.uint32)
    for k in range(BANDS * BAND_ROWS):
        least = np.minimum.reduceat(_rank(place - np.uint32(k)), starts)
        band = k // BAND_ROWS
        keys[:, band] = mix(keys[:, band] + least + np.uint64(band + 1))
    return keys


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def signatures(documents: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``id, n_shingles, set_key`` (equal for equal sets) and ``bands`` for every row."""
    id_type = documents.schema[doc_id].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, first = shingle_sets(batch.column("_text"), shingle)
        size = np.diff(first)
        keys = [np.char.mod("%016x", _sums(mix(values + np.uint64(salt)), first)) for salt in (1, 1 << 50)]
        ends = np.append(0, np.cumsum((size > 0) * BANDS)).astype(np.int32)
        bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(band_keys(values, first).ravel().view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [batch.column("_id"), pa.array(size), pa.array(np.char.add(*keys).astype(object), pa.string()), bands],
            ["id", "n_shingles", "set_key", "bands"],
        )

    rows = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    return map_texts(rows, "_text", f"id {id_type}, n_shingles bigint, set_key string, bands array<bigint>", work)


def _sets_of(documents: DataFrame, ids: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``id, members``: the full sets of the given ids."""
    id_type = documents.schema[doc_id].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, first = shingle_sets(batch.column("_text"), shingle)
        members = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))
        return pa.RecordBatch.from_arrays([batch.column("id"), members], ["id", "members"])

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("_text")).join(ids, "id", "left_semi")
    return map_texts(rows, "_text", f"id {id_type}, members array<bigint>", work)


def _linked_to_leaders(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the members of buckets and their buckets' smallest ids."""
    near = 100 * F.least("n_shingles", "leader_shingles") >= percent * F.greatest("n_shingles", "leader_shingles")
    pairs = members.where(near & (F.col("id") != F.col("leader"))).select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(sets.select(F.col("id").alias("b"), F.col("members").alias("b_set")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("members").alias("a_set")), "a")
        .where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both))
        .select("a", "b")
    )


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The intersection sizes of all pairs of a left and a right set."""
    values = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    shared, column, count = np.unique(values, return_inverse=True, return_counts=True)
    several = count[column] > 1
    owner, column = owner[several], (np.cumsum(count > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        flags = np.zeros((len(left) + len(right), width), np.float32)
        flags[owner[part], column[part] - start] = 1
        total += flags[: len(left)] @ flags[len(left) :].T
    return total.astype(np.int64)


def _linked_across(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the components that a bucket still has after its leader's comparisons.

    At least one side of such a link is outside the leader's component. These
    outsiders and all members are cut into blocks by their number and that of their
    shingles, and each pair of blocks is compared on its own.
    """
    id_type = members.schema["id"].dataType.simpleString()
    now = members.join(found.select(F.col("node").alias("id"), "component"), "id", "left")
    now = now.select("bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    main = found.select(F.col("node").alias("leader"), F.col("component").alias("main"))
    leaders = members.select("bucket", "leader").distinct().join(main, "leader", "left")
    now = now.join(leaders.select("bucket", F.coalesce("main", "leader").alias("main")), "bucket")
    now = now.withColumn("outside", F.col("component") != F.col("main"))
    blocks = lambda size: F.ceil(F.greatest(F.coalesce(F.sum(size), F.lit(0)) / BLOCK_SHINGLES, F.count(size) / BLOCK_DOCUMENTS)).cast("int")
    several = (
        now.groupBy("bucket")
        .agg(F.count("*").alias("size"), blocks("n_shingles").alias("all"), blocks(F.when(F.col("outside"), F.col("n_shingles"))).alias("some"))
        .where("size > 2 and some > 0")
    )
    now = stage(now.join(several, "bucket"), "open")
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    left = now.where("outside").select("bucket", "id", "component", F.lit(True).alias("left"), own("some").alias("i"), every("all").alias("j"))
    right = now.select("bucket", "id", "component", F.lit(False).alias("left"), own("all").alias("j"), every("some").alias("i"))
    rows = left.unionByName(right).join(sets, "id")

    def compare(table: pa.Table) -> pa.Table:
        column = table["members"].combine_chunks()
        ends, values = column.offsets.to_numpy(), column.values.to_numpy()
        every = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        size, component = np.diff(ends), table["component"].to_numpy()
        is_left = table["left"].to_numpy()
        a, b = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        both = _common([every[k] for k in a], [every[k] for k in b])
        close = 100 * both >= percent * (size[a][:, None] + size[b][None, :] - both)
        x, y = np.nonzero(close & (component[a][:, None] != component[b][None, :]))
        ids = table["id"].combine_chunks()
        return pa.table({"a": ids.take(pa.array(a[x])), "b": ids.take(pa.array(b[y]))})

    return rows.groupBy("bucket", "i", "j").applyInArrow(compare, f"a {id_type}, b {id_type}")


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """Per row: ``doc_id, n_shingles, component_id`` (the smallest id it is linked with) and ``kept``."""
    signed = stage(signatures(documents, doc_id, text, shingle), "signatures")
    worded = signed.where("n_shingles > 0 and id is not null")
    classes = worded.groupBy("set_key").agg(F.min_by(F.struct("id", "n_shingles", "bands"), "id").alias("first"))
    classes = stage(classes.select("set_key", "first.*"), "classes")
    buckets = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min(F.struct("id", "n_shingles")).alias("least"), F.count("*").alias("size")).where("size > 1")
    shared = shared.select("bucket", F.col("least.id").alias("leader"), F.col("least.n_shingles").alias("leader_shingles"))
    members = stage(buckets.join(shared, "bucket"), "buckets")
    sets = stage(_sets_of(documents, members.select("id").distinct(), doc_id, text, shingle), "sets")
    links = stage(_linked_to_leaders(members, sets, percent), "links")
    found = connected_components(links)
    across = stage(_linked_across(members, found, sets, percent), "links")
    if not across.isEmpty():
        found = connected_components(links.union(across))
    named = classes.select("set_key", F.col("id").alias("node")).join(found, "node", "left")
    named = named.select("set_key", F.coalesce("component", "node").alias("component"))
    result = signed.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(doc_id) == F.col("component_id"), F.lit(True))
    )


def keep_one_of_each(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that a kept near copy stands for, with all their columns.

    Rows that share an id stay or go together.
    """
    dropped = near_duplicates(documents, doc_id, text).where("not kept").select(doc_id).distinct()
    return documents.join(dropped, doc_id, "left_anti")
