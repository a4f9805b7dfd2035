"""Size thresholds, read from the Spark session config, that select between equivalent execution strategies."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class PositiveIntSetting:
    """A positive integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, got {value}")
        return value


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Maximum rows of one group processed by a single task. Larger groups are split across tasks.
TASK_ROWS = PositiveIntSetting("spark.callplan.taskRows", 100_000)

# Maximum measured size of a broadcast lookup table. Larger tables use a shuffle join.
BROADCAST_BYTES = PositiveIntSetting("spark.callplan.broadcastBytes", 32 * 1024 * 1024)

# Maximum length of a weight vector broadcast by MLlib. Its optimiser keeps about 25 copies in memory.
MODEL_WIDTH = PositiveIntSetting("spark.callplan.modelWidth", 10_000_000)

# Training rows processed per core at a time. MLlib caches them at up to about 300 bytes per row.
FIT_ROWS = PositiveIntSetting("spark.callplan.fitRows", 500_000)
