"""Join a lookup table with one row per key to a large fact table whose join keys may be heavily skewed."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, desc, expr

from fleetmeter.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.fleetmeter.broadcastLimitBytes"

# Higher than Spark's broadcast threshold, because it applies to measured sizes rather than estimates.
DEFAULT_BROADCAST_LIMIT = 64 * 2**20
ROW_OVERHEAD_BYTES = 32


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast lookup, or a negative value if broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per key, and an upper bound on its size."""

    frame: DataFrame
    size_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> Self:
        """Materialize the table and measure its size from the JSON-encoded length of its rows."""
        size = expr(
            f"coalesce(sum(octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES}), 0)"
        )
        materialized = materialize(df, size=size)
        return cls(materialized.frame, materialized.measures["size"])

    def attach(
        self, facts: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the lookup to `facts` (`inner`, `left` or `left_semi`).

        A lookup within the broadcast limit is broadcast to avoid shuffling the facts. Otherwise, the most
        frequent keys are salted across a number of tasks proportional to their share of the rows.
        """
        if self.size_bytes <= get_broadcast_limit(facts.sparkSession):
            return facts.join(broadcast(self.frame), list(join_keys), how)
        skewed_keys = broadcast(_find_skewed_keys(facts, join_keys))
        # Derive the salt from the input partition id, so a retried task assigns each row the same salt.
        salted_facts = facts.join(skewed_keys, list(join_keys), "left").withColumn(
            "_salt", expr("spark_partition_id() % coalesce(_ways, 1)")
        )
        replicated_lookup = self.frame.join(
            skewed_keys, list(join_keys), "left"
        ).withColumn("_salt", expr("explode(sequence(0, coalesce(_ways, 1) - 1))"))
        return (
            salted_facts.drop("_ways")
            .join(replicated_lookup.drop("_ways"), [*join_keys, "_salt"], how)
            .drop("_salt")
        )


def _find_skewed_keys(facts: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the N most frequent keys with their salt bucket counts, where N is the number of shuffle partitions.

    Any omitted key has no more rows than an average partition.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = facts.groupBy(*join_keys).agg(count("*").alias("_rows"))
    top_keys = materialize(
        counts.orderBy(desc("_rows")).limit(num_partitions), total=F.sum("_rows")
    )
    num_salt_buckets = ceil(
        col("_rows") * num_partitions / (top_keys.measures["total"] or 1)
    )
    return top_keys.frame.select(*join_keys, num_salt_buckets.alias("_ways"))
