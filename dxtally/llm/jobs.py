"""The operators applied to stored tables; each job is ``(spark, data_dir)``.

Jobs read ``documents`` (``doc_id, text, lang``), ``labels`` (``doc_id, quality, toxic``) and
``benchmark`` (``item_id, text``) as Parquet, and tokenizer files from the folder that the
environment variable ``TOKENIZER_DIR`` names, unless they are given one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dxtally.llm import chunk_dedup, chunk_encoding, circulant_minhash, collocations, filter_paths, maxent_lm, overlap_counts, quality_forest, record_files, retrieval_packing, suffix_decontamination, toxicity_cnn
from dxtally.llm.staging import stage_path

CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule counts of every document, and whether the rules and the isolation forest keep it."""
    documents = _table(spark, data_dir, "documents")
    return quality_forest.score_quality(documents, quality_forest.fit_forest(documents, _table(spark, data_dir, "labels")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it stands in benchmark items, and in which."""
    return suffix_decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; one fold in four is held out of training."""
    documents = _table(spark, data_dir, "documents")
    net = toxicity_cnn.fit_network(documents.where(_fold(4) != 2), _table(spark, data_dir, "labels").where(_fold(4) != 2))
    return toxicity_cnn.score_toxicity(documents, net).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "threshold", "flagged"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document is in, by distinct pairs of neighbouring words."""
    return circulant_minhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=2)


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = overlap_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_records(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token records, read the files back, and describe each record."""
    folder = stage_path(spark, "records")
    record_files.write_records(_table(spark, data_dir, "documents"), folder, _tokenizer("word_bpe_49k.json", tokenizers), end_id=2)
    return record_files.read_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "file", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of documents that other documents already hold."""
    return chunk_dedup.repeated_spans(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document; one fold in ten is held out of training."""
    documents = _table(spark, data_dir, "documents")
    model, counts = maxent_lm.fit_model(documents.where(_fold(10) != 0))
    return maxent_lm.score_texts(documents, model, counts).withColumn("held_out", _fold(10) == 0)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of documents in training sequences of 2048 tokens, related documents together."""
    pieces = retrieval_packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in each order that they could run in."""
    return filter_paths.audit_text_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them."""
    coded = chunk_encoding.encode_and_decode(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizers))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"))
