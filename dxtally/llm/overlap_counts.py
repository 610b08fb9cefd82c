"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A tokenizer needs memory in proportion to its text, many times over. A text of
more than ``CHUNK`` characters is therefore encoded in chunks that overlap. Two
neighbours are spliced where a word of the tokenizer begins at the same
character in both. From such a place on, ids depend on the following text alone,
so the spliced ids are those of the whole text. Where the overlap holds no such
place, as in one endless word, it is doubled until it does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dxtally.llm.text_arrays import map_texts
from dxtally.llm.token_encoding import encoder

CHUNK, OVERLAP = 1 << 15, 256
#: A chunk isn't trusted in its last characters: a contraction or special token may go on behind them.
MARGIN = 32


def _encode(tokenizer: Tokenizer, text: str) -> tuple[np.ndarray, dict[int, int]]:
    """The ids of a stretch of text, and the tokens that begin a word by their first character."""
    found = tokenizer.encode(text, add_special_tokens=False)
    begins: dict[int, int] = {}
    word = object()
    for k, (now, (start, _)) in enumerate(zip(found.word_ids, found.offsets, strict=True)):
        if now is None or now != word:
            begins.setdefault(start, k)
        word = now
    return np.array(found.ids, np.int64), begins


def encode_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """The ids of a text, as the tokenizer gives them for the whole of it."""
    begin, end = 0, min(chunk, len(text))  # the ids hold from ``begin`` on
    ids, words = _encode(tokenizer, text[:end])
    skip, out = 0, []
    while end < len(text):
        reach, further = overlap, min(len(text), end + chunk)
        while True:
            start = max(begin, end - reach)
            if start == begin:
                ids_2, words_2 = _encode(tokenizer, text[begin:further])
                splice = begin
                break
            ids_2, words_2 = _encode(tokenizer, text[start:further])
            common = [at + begin for at in words if start < at + begin < end - MARGIN and at + begin - start in words_2]
            if common:
                splice = min(common)
                break
            reach *= 2
        if splice > begin:
            out.append(ids[skip : words[splice - begin]])
            skip = words_2[splice - start]
            words = {at + start - splice: k for at, k in words_2.items() if at + start >= splice}
            begin = splice
        else:
            words = words_2
        ids, end = ids_2, further
    return np.concatenate([*out, ids[skip:]])


def count_tokens(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Per row: ``doc_id, n_bytes`` (UTF-8) and ``n_tokens`` by the tokenizer file; null texts have none."""
    id_type = documents.schema[doc_id].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = encoder(tokenizer)
        texts = batch.column("_text").to_pylist()
        counts = [len(encode_in_chunks(own.tokenizer, t, chunk)) if t and len(t) > chunk else len(own.packed(t)) // own.kind.itemsize for t in texts]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64()), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("_text"))
    return map_texts(rows, "_text", f"id {id_type}, n_bytes bigint, n_tokens bigint", work, keep_caches=True).withColumnRenamed("id", doc_id)
