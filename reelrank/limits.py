"""Size limits that control partitioning and execution strategy. None affects an exact job's result.

Each can be set per session as ``spark.reelrank.<name>``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    name: str
    default: int

    @property
    def setting(self) -> str:
        return f"spark.reelrank.{self.name}"

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum number of vectors to broadcast for scoring; larger sets are scored tile by tile.
BROADCAST_VECTORS = Limit("broadcastVectors", 200_000)

# Number of vectors or movies along one dimension of a tile.
TILE_SIZE = Limit("tileSide", 50_000)

# Maximum rows per key before it is salted for joins and split into ranges for windows.
HOT_KEY_ROWS = Limit("hotKeyRows", 250_000)

# Target number of pairs or edges held in memory per task.
TASK_ROWS = Limit("taskRows", 4_000_000)

# Target number of rows per task for a sort or aggregation after a shuffle.
SORTED_ROWS = Limit("sortedRows", 500_000)

# Maximum rated movies per user for which all co-occurrences are counted individually.
MAX_HISTORY_LENGTH = Limit("longestHistory", 10_000)

# Number of events per cached block of training data.
BLOCK_EVENTS = Limit("blockEvents", 1_000_000)

# Maximum bytes of running sums held by a task or the driver.
SUM_BYTES = Limit("sumBytes", 256 << 20)
