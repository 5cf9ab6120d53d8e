"""Continuous loading of delivered files into bronze with Structured Streaming.

Delivered files land in a folder as Parquet line tables (the columns of
``event_lines``); each landing file holds complete delivered files.  The file
source tracks which landing files were processed in the checkpoint, so a
restart neither skips nor repeats one.  Each micro-batch is parsed with the
batch rules and written with dynamic partition overwrite keyed by the
delivered file name, so a micro-batch replayed after a failure rewrites the
same partitions instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmart.sources import event_files
from clickmart.sources.tables import EVENT_LINES_SCHEMA


def event_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered lines as a stream, oldest landing file first."""
    return (
        spark.readStream.schema(EVENT_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def start_event_file_loader(
    lines: DataFrame,
    bronze_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending parsed rows to bronze and bad lines to quarantine, one micro-batch at a time."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            event_files.write_by_file(event_files.parse_event_lines(batch), bronze_dir, "source_file")
            event_files.write_by_file(event_files.quarantine_event_lines(batch), quarantine_dir, "file_name")
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
