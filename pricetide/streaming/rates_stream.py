"""Exchange-rate payloads staged continuously as files land.

The landing folder receives JSON-lines files of payload rows.  A file
stream with an explicit schema reads them oldest first; payload ids are
deduplicated in streaming state (no watermark, so a file landing days
late is still staged, and one landing twice is staged once), parsed as
the batch staging step parses them, and appended to the staging folder by
the file sink.  Progress and state live in the checkpoint folder, so a
stop and restart at any point neither loses nor repeats a payload.

The newest-rate stream keeps one aggregate per currency (the maximum of
(fetched_at, rate)) across micro-batches and rewrites the small result
table after every batch; late or repeated files can never replace a newer
rate because the maximum ignores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide import schemas as S
from pricetide.plans.rates import USD, staged_rows


def landed_payloads(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.RATE_PAYLOADS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(landing)


def start_staging(spark: SparkSession, landing: str, staging_path: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stage every landed payload once into Parquet files at `staging_path`."""
    payloads = landed_payloads(spark, landing, files_per_batch).dropDuplicates(["payload_id"])
    writer = (staged_rows(payloads).writeStream.format("parquet")
              .option("path", staging_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_latest(spark: SparkSession, landing: str, latest_path: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the newest USD-based rate per currency in the table at `latest_path`."""
    rows = staged_rows(landed_payloads(spark, landing, files_per_batch))
    best = (rows.filter(F.col("base_currency") == USD).groupBy("target_currency")
            .agg(F.max(F.struct("fetched_at", "rate")).alias("best")))

    def publish(batch: DataFrame, _epoch: int) -> None:
        (batch.select("target_currency", F.col("best.fetched_at").alias("fetched_at"),
                      F.col("best.rate").alias("rate"))
         .write.mode("overwrite").parquet(latest_path))

    writer = (best.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
