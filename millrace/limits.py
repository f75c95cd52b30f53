"""Size thresholds at which operators switch from their simple plan to their large-data plan.

Each limit is a Spark configuration setting. Limits affect how work is partitioned, never the results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Skew threshold: a key or group with more rows than this is split across tasks.
SPLIT_ROWS = Limit("spark.millrace.splitRows", 50_000)

# A table is broadcast only if its measured size is within both limits.
BROADCAST_ROWS = Limit("spark.millrace.broadcastRows", 200_000)
BROADCAST_BYTES = Limit("spark.millrace.broadcastBytes", 32 << 20)

# Maximum claims per group of scarce products that allocation processes sequentially in one pass.
SERIAL_CLAIMS = Limit("spark.millrace.serialClaims", 1_000_000)

# Soft cap on stored bytes read per micro-batch. A batch always reads some data; the rest is deferred.
TRIGGER_BYTES = Limit("spark.millrace.triggerBytes", 64 << 30)

# Target bucket size when hash-partitioning a keyed table by its keys.
BUCKET_BYTES = Limit("spark.millrace.bucketBytes", 32 << 20)

# After ROLL_BATCHES batches, a job's append-only table compacts those smaller than ROLL_BYTES into large files.
ROLL_BATCHES = Limit("spark.millrace.rollBatches", 20)
ROLL_BYTES = Limit("spark.millrace.rollBytes", 1 << 30)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
