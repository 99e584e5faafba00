"""Size thresholds that select an execution strategy. They never affect results.

Each is a session setting, so `--conf spark.tripframe.hotKeyRows=1000000` tunes it for a cluster.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class ConfigLimit(NamedTuple):
    """A Spark config key and its default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# A key with more rows than this is salted in joins and range-partitioned in windows.
HOT_KEY_ROWS = ConfigLimit("spark.tripframe.hotKeyRows", 100_000)
# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = ConfigLimit("spark.tripframe.tileRows", 500)
# Maximum data size, in bytes, at which a dimension table is broadcast.
BROADCAST_BYTES = ConfigLimit("spark.tripframe.broadcastBytes", 32 * 2**20)
# Maximum number of values to inline as literals in a query plan.
LITERAL_LIST_ROWS = ConfigLimit("spark.tripframe.literalListRows", 100)
# A graph with more edges than this is processed with iterative joins instead of in a single task.
TASK_GRAPH_LINKS = ConfigLimit("spark.tripframe.taskGraphLinks", 500_000)
# A stream that requires ordered input processes its backlog in chunks of about this many rows.
STEP_ROWS = ConfigLimit("spark.tripframe.stepRows", 100_000_000)
# Result files are compressed if more routes than this are appended at once.
PLAIN_TEXT_ROWS = ConfigLimit("spark.tripframe.plainTextRows", 10_000)

SHUFFLE_PARTITIONS = ConfigLimit("spark.sql.shuffle.partitions", 200)
