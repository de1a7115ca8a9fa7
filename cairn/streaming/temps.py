"""Monthly readings as a stream: quarantine and an upserted current table.

Valid readings update their (station, year, month) when they were loaded
later than the stored one, or at the same time with a larger value; the
state is a streaming ``max`` over (loaded_at, temp_c, source), so late or
replayed readings change nothing. Each micro-batch writes the keys it
updated to its own folder, named by batch id (a replay overwrites it), and
the current table is the largest version of every key in that change log.
Rejected rows go to a parquet file sink, which is exactly-once through its
own commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.plans.temps import reject_reason

KEY = ["station_id", "year", "month"]


def tagged(stream: DataFrame) -> DataFrame:
    return stream.withColumn("reason", reject_reason(F.col("month"), F.col("temp_c")))


def current_updates(stream: DataFrame) -> DataFrame:
    valid = tagged(stream).where(F.col("reason").isNull())
    return valid.groupBy(*KEY).agg(F.max(F.struct("loaded_at", "temp_c", "source")).alias("v"))


def start_latest(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    w = (current_updates(stream).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_rejects(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    rej = tagged(stream).where(F.col("reason").isNotNull())
    w = rej.writeStream.format("parquet").outputMode("append").option("path", out) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def latest_table(spark: SparkSession, out: str) -> DataFrame:
    log = spark.read.parquet(out)
    cur = log.groupBy(*KEY).agg(F.max("v").alias("v"))
    return cur.select(*KEY, F.col("v.temp_c").alias("temp_c"), F.col("v.source").alias("source"),
                      F.col("v.loaded_at").alias("loaded_at"))
