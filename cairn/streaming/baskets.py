"""Running per-item basket counts over a stream of baskets.

Baskets are cleaned as in batch mining, deduplicated on ``tid`` (a basket
delivered twice, for example replayed after a restart, counts once) and
exploded into items plus one marker row per basket, so a single streaming
aggregation keeps both the per-item counts and the basket count. Updated
counts of each micro-batch are written to their own folder, named by the
batch id, so a replayed batch overwrites rather than duplicates; the
current table is the latest count of every item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.operators.patterns import clean_items

BASKET_MARKER = None  # the item value of the per-basket marker row


def item_count_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregate (item, freq); the NULL item counts baskets."""
    b = stream.where(F.col("items").isNotNull()).select("tid", clean_items(F.col("items")).alias("items"))
    b = b.dropDuplicates(["tid"])
    marked = F.concat(F.array(F.lit(BASKET_MARKER).cast("string")), F.col("items"))
    ex = b.select("tid", F.explode(marked).alias("item"))
    return ex.groupBy("item").agg(F.count("*").alias("freq"))


def start_item_support(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the counting query; updates land in ``out/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    w = (item_count_updates(stream).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def item_support_table(spark: SparkSession, out: str) -> DataFrame:
    """Current state: (item, freq, support) with support = freq / baskets seen."""
    upd = spark.read.parquet(out)
    # counts only grow, so the latest count of an item is its largest
    cur = upd.groupBy("item").agg(F.max("freq").alias("freq"))
    n = cur.where(F.col("item").isNull()).select(F.col("freq").alias("_n"))
    items = cur.where(F.col("item").isNotNull())
    return items.crossJoin(n).select("item", "freq", (F.col("freq") / F.col("_n")).alias("support"))
