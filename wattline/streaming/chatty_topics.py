"""Heavy-hitter detection for broker topics, using a fixed number of counters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.plans.keys import union_by_name
from wattline.sources.tables import ShardedTable
from wattline.streaming.job import StreamJob


class FrequentTopicsJob(StreamJob):
    """Maintains a mergeable Misra-Gries summary of topic frequencies (Agarwal et al., 2012).

    Counts are never overestimated, and are underestimated by at most total / `counters`, regardless
    of arrival order. Every topic with at least `min_share` of all messages is reported.
    """

    caches_batches = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_share: float = 0.01,
        counters: int = 1000,
    ):
        if min_share * counters <= 1:
            raise ValueError(
                f"{counters} counters cannot tell a share of {min_share} from none"
            )
        super().__init__(spark, folder)
        self.min_share = min_share
        self.counters = counters
        self.summary = ShardedTable(
            spark,
            f"{folder}/summary",
            schema="topic string, message_count bigint, total_messages bigint",
            key=("topic",),
            shards=1,
        ).create()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("topic", F.lit(1).alias("message_count"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        shards = range(self.summary.shards)
        self.summary.rewrite(
            shards, lambda summary_df: self._merged(summary_df, batch_df), batch_id
        )

    def result(self) -> DataFrame:
        min_count = (self.min_share - 1 / self.counters) * F.col("total_messages")
        return self.summary.read().filter(F.col("message_count") >= min_count)

    def _merged(self, summary_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Merge a batch and keep the top counts, subtracting the minimum if all counters are used."""
        total_messages = (
            summary_df.agg(F.max("total_messages")).first()[0] or 0
        ) + batch_df.count()
        top_topics_df = (
            union_by_name([summary_df, batch_df])
            .groupBy("topic")
            .agg(F.sum("message_count").alias("message_count"))
            .orderBy(F.desc("message_count"), "topic")
            .limit(self.counters)
        )
        global_window = Window.partitionBy()
        is_full = F.count("*").over(global_window) == self.counters
        decrement = F.when(
            is_full, F.min("message_count").over(global_window)
        ).otherwise(0)
        return top_topics_df.select(
            "topic",
            (F.col("message_count") - decrement).alias("message_count"),
            F.lit(total_messages).cast("bigint").alias("total_messages"),
        )
