"""Structured Streaming ingest of workbooks as they land, each file once.

The file source records every file it has handed out in the checkpoint, and
a de-duplication on ``path`` (its state is one entry per file) keeps a file
that is listed again under the same path from being ingested twice. Decoded
rows are appended by the file sink, whose commit log makes each batch's
output appear exactly once, however often the job stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dxtally.sources.workbooks import INGEST_SCHEMA, ingest_partition, one_file_per_batch, ship_decoder
from dxtally.workspace import run_path

LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
INGEST_COLUMNS = ("source_file", "source_row", "service", "flag", "code", "label")


def landing_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``.xlsx`` files landing in ``folder``, as a binary-file listing."""
    reader = spark.readStream.format("binaryFile").schema(LISTING_SCHEMA).option("pathGlobFilter", "*.xlsx")
    reader = reader.option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def listing_stream(
    spark: SparkSession, folder: str, table: str = "extract_workbooks", files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of stored binary-file listings (``path, content`` rows) landing in ``folder``."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def decode_stream(listing: DataFrame) -> DataFrame:
    """Decoded rows of each newly listed workbook; a path seen before is skipped."""
    ship_decoder()
    files = listing.select("path", "content").dropDuplicates(["path"])
    return files.mapInArrow(ingest_partition, INGEST_SCHEMA)


def start_ingest(listing: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start appending decoded workbook rows to the Parquet table at ``output``."""
    writer = (
        decode_stream(listing)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    # The stream keeps the settings in force when it starts: one file per Arrow batch.
    with one_file_per_batch(listing.sparkSession):
        return writer.start()


def streaming_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored workbook listing to completion and return the ingested table."""
    run = run_path(spark, "streaming_workbook_ingest")
    output = f"{run}/table"
    query = start_ingest(listing_stream(spark, data_dir), output, f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(INGEST_SCHEMA).parquet(output).select(*INGEST_COLUMNS)
