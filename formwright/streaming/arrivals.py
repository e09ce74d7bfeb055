"""Submissions per day from the arrival log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwright.tables import SCHEMAS


def registry_stream(spark: SparkSession, log_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The arrival log (parquet files under ``log_path``) as a stream."""
    reader = spark.readStream.schema(SCHEMAS["form_registry"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(log_path)


def submissions_per_day(log: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Distinct forms submitted per calendar day and how many of them were logged late.

    Repeated log rows are dropped across micro-batches; the per-day counts are updated when
    late rows arrive, however late, since they are grouped by submission day.  No watermark is
    used: a row that arrives out of order must still count, so the de-duplication state keeps
    one key per form (use the RocksDB state store provider for large logs)."""
    deduped = log.dropDuplicates(["workbook_id"])
    late = (F.unix_timestamp("received_at") - F.unix_timestamp("submitted_at")) > F.lit(late_after_hours * 3600)
    return deduped.groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_forms"), F.count(F.when(late, F.lit(1))).alias("n_late")
    )


def run_submissions_per_day(spark: SparkSession, log_path: str, output_table: str, checkpoint: str,
                            files_per_batch: int | None = None, available_now: bool = True):
    """Keep ``output_table`` equal to the current per-day counts; state lives in ``checkpoint``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_table)

    counts = submissions_per_day(registry_stream(spark, log_path, files_per_batch))
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
