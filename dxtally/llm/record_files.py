"""Token ids in files of length-delimited binary records.

A record is framed as in the TFRecord format: the payload's length (8 bytes), the
length's checksum, the payload, the payload's checksum. Numbers are little-endian,
checksums are masked CRC-32C. The payload is one document's ids, 2 bytes each, or 4
if the vocabulary needs them.

``write_records`` sorts the documents by id over the files; nulls come first. Beside
the files lies a Parquet table ``index`` with each record's file, offset, id and place
in the sequence of all tokens, so that readers can fetch records in any order. A
task that is run again writes a new file, and the index names only files of
tasks that ended well. Executors write through ``pyarrow.fs``, so the folder may be
in any store that it opens and must be visible to all of them.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dxtally.llm.text_arrays import slices
from dxtally.llm.token_encoding import encoder

_BLOCK = 1024


def _crc_tables() -> np.ndarray:
    """Row d has what a byte adds to the CRC-32C of a block that ends d bytes behind it."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, value >> 1 ^ np.uint32(0x82F63B78), value >> 1)
    rows = [value]
    for _ in range(_BLOCK - 1):
        rows.append(value[rows[-1] & 0xFF] ^ rows[-1] >> np.uint32(8))
    return np.array(rows)


_TABLES = _crc_tables()
_BEHIND = np.arange(_BLOCK)[::-1]


def crc32c(data: bytes) -> int:
    """The CRC-32C of some bytes, a block at a time: it is linear, so each byte adds its part."""
    state = 0xFFFFFFFF
    for at in range(0, len(data), _BLOCK):
        block = np.frombuffer(data[at : at + _BLOCK], np.uint8).copy()
        n = len(block)
        block[:4] ^= np.frombuffer(struct.pack("<I", state), np.uint8)[:n]
        state = int(np.bitwise_xor.reduce(_TABLES[_BEHIND[_BLOCK - n :], block])) ^ (state >> 8 * n)
    return state ^ 0xFFFFFFFF


def masked(crc: int) -> int:
    """A checksum that can itself be part of checked data: rotated by 15 bits, plus a constant."""
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


@lru_cache(maxsize=1 << 16)
def _header(size: int) -> bytes:
    """A payload's length with its checksum; many records have the same."""
    length = struct.pack("<Q", size)
    return length + struct.pack("<I", masked(crc32c(length)))


def frame(payload: bytes) -> bytes:
    """One record."""
    return b"".join([_header(len(payload)), payload, struct.pack("<I", masked(crc32c(payload)))])


def unframe(record: bytes) -> bytes:
    """A record's payload; raises ValueError if it is damaged."""
    payload = record[12:-4]
    if record[:12] != _header(len(payload)) or record[-4:] != struct.pack("<I", masked(crc32c(payload))):
        raise ValueError("damaged record")
    return payload


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(folder)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(folder)


def write_records(documents: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the records and their index to a new folder."""
    id_type = documents.schema[doc_id].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(tokenizer), TaskContext.get().partitionId()
        store, path = _store(folder)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.records"
        first = next(batches, None)
        if first is None:
            return
        store.create_dir(path, recursive=True)
        at = start = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            while first is not None:
                for texts in slices(first, "_text"):
                    rows = []
                    ids, places = own.encode(texts.column("_text"), end_id)
                    for a, b in pairwise(places.tolist()):
                        record = frame(ids[a:b].tobytes())
                        out.write(record)
                        rows.append((part, name, at, len(record), own.kind.itemsize, start + a, b - a))
                        at += len(record)
                    start += len(ids)
                    columns = [pa.array(x) for x in zip(*rows, strict=True)]
                    yield pa.RecordBatch.from_arrays([texts.column("id"), *columns], ["id", "part", "file", "offset", "length", "width", "start", "n_tokens"])
                first = next(batches, None)

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("_text")).repartitionByRange("id").sortWithinPartitions("id")
    schema = f"id {id_type}, part bigint, file string, offset bigint, length bigint, width bigint, start bigint, n_tokens bigint"
    rows.mapInArrow(work, schema).withColumnRenamed("id", doc_id).write.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start`` counted over all files, and each record's ``ids`` as 32-bit little-endian integers.

    Any filter or order on the index may come first; each record is fetched by its offset.
    """
    index = spark.read.parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # a row per file
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    index = index.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("earlier")).drop("earlier")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name, file = None, None
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows, ids = batch.slice(at, 1000), []
                for own, offset, length, width in zip(*(rows.column(c).to_pylist() for c in ("file", "offset", "length", "width")), strict=True):
                    if own != name:
                        if file:
                            file.close()
                        name, file = own, store.open_input_file(f"{path}/{own}")
                    file.seek(offset)
                    ids.append(np.frombuffer(unframe(file.read(length)), f"<u{width}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], [*rows.schema.names, "ids"])
        if file:
            file.close()

    return index.mapInArrow(work, f"{', '.join(f'`{n}` {t}' for n, t in index.dtypes)}, ids binary")
