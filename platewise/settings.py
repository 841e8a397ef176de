"""Tuning settings for partitioning work. They affect speed and memory use, never results.

Each is read from the session configuration, so it can be set with `--conf` or `spark.conf.set`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of `df`, or the default if unset."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Input size that a single task can join, making hot key detection not worth its cost.
SMALL_INPUT_BYTES = Setting("spark.platewise.smallInputBytes", 256 << 20)
# Maximum size of a stored table to broadcast.
BROADCAST_BYTES = Setting("spark.platewise.broadcastBytes", 10 << 20)
# Maximum rows per join key in one task; keys with more rows are salted.
ROWS_PER_TASK = Setting("spark.platewise.rowsPerTask", 1_000_000)
# Row count above which a key is aggregated map-side instead of shuffling its rows to one task.
GATHERED_ROWS = Setting("spark.platewise.gatheredRows", 10_000)
# Stored bytes per task for operations with high row fan-out, such as tokenization.
EXPANDING_BYTES = Setting("spark.platewise.expandingBytes", 6 << 20)
# Input size above which jobs that shuffle IDs repeatedly first map them to compact IDs.
SHORT_ID_BYTES = Setting("spark.platewise.shortIdBytes", 12 << 20)
# Rows per side of the square tiles used to split a large group for pair generation.
PAIR_TILE_SIDE = Setting("spark.platewise.pairTileSide", 500)
# Number of co-occurrence terms summed per task.
PAIR_TERMS = Setting("spark.platewise.pairTerms", 2_000_000)
# Business count above which a user's history is considered long and is not expanded into pairs.
LONG_HISTORY = Setting("spark.platewise.longHistory", 1_000)
# Visitor count above which a business is retained as a feature even in long histories.
BUSY_BUSINESS = Setting("spark.platewise.busyBusiness", 2_000)
# Similarity joins avoid generating pairs on elements that occur in more sets than this.
COMMON_ELEMENT = Setting("spark.platewise.commonElement", 64)
# Tile dimensions for block matrix multiplication: businesses, and rows of the left matrix.
SHELF_WIDTH = Setting("spark.platewise.shelfWidth", 4_096)
TILE_ROWS = Setting("spark.platewise.tileRows", 25_000)
# The same config key, for tiles that select the top k by co-occurrence. The city's counts are
# replicated to every row block and are much larger than the rows, so the default is higher.
TALL_TILE_ROWS = Setting(TILE_ROWS.key, 250_000)
# Number of businesses in a column block that a task processes as one dense matrix.
PANEL_WIDTH = Setting("spark.platewise.panelWidth", 512)
# Maximum graph size, in rows, for solving the random walk inside tasks. Larger graphs are solved
# with joins, in batches of WAVE_CELLS (business, target) pairs.
GRAPH_ROWS = Setting("spark.platewise.graphRows", 2_000_000)
WAVE_CELLS = Setting("spark.platewise.waveCells", 1_000_000_000)
# Maximum number of stop words to inline in the query plan instead of joining.
INLINE_WORDS = Setting("spark.platewise.inlineWords", 2_000)
