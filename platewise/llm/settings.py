"""Partitioning settings for corpus jobs. They affect speed and memory use, never results."""

from platewise.settings import Setting

# Bytes of text per document block.
BLOCK_BYTES = Setting("spark.platewise.llm.blockBytes", 4 << 20)
# Keys per partition of a count table.
PARTITION_KEYS = Setting("spark.platewise.llm.partitionKeys", 500_000)
# Shingles per side of a tile in the Jaccard join.
CELL_SHINGLES = Setting("spark.platewise.llm.cellShingles", 100_000)
# Groups with more cells than this are pre-clustered, unless link counts are required.
LARGE_GROUP_CELLS = Setting("spark.platewise.llm.crowdCells", 32)
# Words per FM-index shard, before passages are deduplicated.
SHARD_WORDS = Setting("spark.platewise.llm.shardWords", 500_000)
# Anchors with more occurrences than this are hot keys, whose passages are split across shards.
COMMON_ANCHOR = Setting("spark.platewise.llm.commonAnchor", 2_000)
