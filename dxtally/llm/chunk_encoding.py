"""Token ids of texts and texts of token ids, with chunks that documents share encoded once.

A gear rolling hash over the last 16 bytes picks where a text is cut, about every 300
bytes, so a passage is cut alike in every document that holds it. A worker encodes
each different chunk once and remembers its ids; memory for that is bounded in bytes.

A cut may fall anywhere, also inside a word or a special token, where the ids of the
two chunks differ from those of the whole text. Of a chunk only the ids between its
first and last sure word edge are used (one space between two words, where the tokenizer
begins afresh). What lies between the sure edges on both sides of a cut is encoded again
as one stretch. If a chunk has no such edge, as in text without spaces, the stretch takes in
further chunks until it reaches one. The ids are exactly those of the whole text.

Null texts are empty and have no ids.
"""

from __future__ import annotations

import gc
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dxtally.llm.chunk_dedup import rolling_hash
from dxtally.llm.text_arrays import map_texts, worker_caches
from dxtally.llm.token_encoding import Encoder, encoder

#: A cut where these bits of the rolling hash are 0, but none within ``LEAST`` bytes of the one before.
_CUT, LEAST = np.uint32(0xFF << 8), 64
#: Bytes of chunks and ids that a worker remembers before it starts afresh.
CACHE_BYTES = 48 << 20

_SURE_EDGE = re.compile(r"(?<=\S)(?= \S)")


class ChunkEncoder:
    """Encodes texts by their chunks; ``words`` encodes what no chunk has given yet."""

    def __init__(self, words: Encoder):
        self.words, self.size = words, 0
        self.chunks: dict[bytes, tuple[str, bytes, str] | None] = {}
        self.lead = len(words.packed("a"))
        tokenizer = words.tokenizer
        self.tokens = pa.array([tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size())])

    def from_edge(self, text: str) -> bytes:
        """The packed ids of a text that begins at a sure edge; a word before it spares the search for odd white space."""
        return self.words.packed("a" + text)[self.lead :]

    def chunk(self, chunk: bytes) -> tuple[str, bytes, str] | None:
        """The text before the first sure edge, the ids from there to the last, and the text behind it."""
        text, found = chunk.decode(), None
        edge = _SURE_EDGE.search(text)
        if edge:
            first, last = edge.start(), text.rfind(" ")
            while not _SURE_EDGE.match(text, last):
                last = text.rfind(" ", 0, last)
            found = text[:first], self.from_edge(text[first:last]) if last > first else b"", text[last:]
        self.size += 2 * len(chunk) + 400 + (len(found[1]) if found else 0)
        if self.size > CACHE_BYTES:
            self.chunks.clear()
            self.size = 0
        self.chunks[chunk] = found
        return found

    def packed(self, text: bytes, cuts: list[int]) -> bytes:
        """The packed ids of a whole text that is cut at the given places."""
        out, stretch, at = [], [], 0
        encode = self.words.packed
        for to in (*cuts, len(text)):
            if to - at < LEAST and to < len(text):
                continue
            chunk, at = text[at:to], to
            found = self.chunks[chunk] if chunk in self.chunks else self.chunk(chunk)
            if found is None:
                stretch.append(chunk.decode())
            else:
                out += encode("".join((*stretch, found[0]))), found[1]
                stretch, encode = [found[2]], self.from_edge
        out.append(encode("".join(stretch)))
        return b"".join(out)

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text of a column."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
        at = at - at[0]
        # The rolling hash must not reach into the text before, nor a cut split a character.
        cuts = np.flatnonzero((rolling_hash(data)[:-1] & _CUT == 0) & (data[1:] & 0xC0 != 0x80)) + 1 if len(data) > 16 else at[:0]
        cuts = cuts[cuts - at[np.searchsorted(at, cuts, side="right") - 1] >= 16]
        own = np.searchsorted(cuts, at)
        packed = [self.packed(data[a:b].tobytes(), (cuts[i:j] - a).tolist()) for a, b, i, j in zip(at[:-1], at[1:], own[:-1], own[1:], strict=True)]
        ends = np.cumsum([0, *map(len, packed)]) // self.words.kind.itemsize
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), self.words.kind).astype(np.int32)))

    def texts(self, ids: pa.ListArray) -> pa.Array:
        """The text that the tokenizer decodes from each list of ids, special tokens included."""
        if self.words.tokenizer.decoder is None:
            return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")
        return pa.array([self.words.tokenizer.decode(own, skip_special_tokens=False) for own in ids.to_pylist()], pa.string())


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker's chunk encoder for a tokenizer file; tasks that follow each other share its chunks."""
    return ChunkEncoder(encoder(path))


def free_chunks() -> None:
    """Forget this worker's chunks."""
    if chunk_encoder.cache_info().currsize:
        chunk_encoder.cache_clear()
        gc.collect()


worker_caches.append(free_chunks)


def encode_and_decode(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, the text's token ``ids`` by the tokenizer file, and the text ``decoded`` from them."""
    id_type = documents.schema[doc_id].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = chunk_encoder(tokenizer)
        ids = own.ids(batch.column("_text"))
        return pa.RecordBatch.from_arrays([batch.column("id"), ids, own.texts(ids)], ["id", "ids", "decoded"])

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("_text"))
    return map_texts(rows, "_text", f"id {id_type}, ids array<int>, decoded string", work, keep_caches=True).withColumnRenamed("id", doc_id)
