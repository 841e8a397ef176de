import pytest

from platewise.llm import queries, settings
from tests.conftest import TIGHT_LIMITS
from tests.support import collect_sorted_rows

# Thresholds low enough that 100 short documents span many blocks, partitions, cells and shards.
TIGHT_CORPUS_LIMITS = {
    settings.BLOCK_BYTES: 2_000,
    settings.PARTITION_KEYS: 700,
    settings.CELL_SHINGLES: 1_000,
    settings.LARGE_GROUP_CELLS: 2,
    settings.SHARD_WORDS: 3_000,
    settings.COMMON_ANCHOR: 6,
}


@pytest.fixture(scope="session")
def tight_spark(spark):
    """A session with small corpus partitions, no broadcast joins and tiny Arrow batches."""
    session = spark.newSession()
    for setting, value in (TIGHT_LIMITS | TIGHT_CORPUS_LIMITS).items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    """The sample document texts, ordered by their zero-based `doc_id`."""
    docs = queries.read_documents(spark, sample_dir)
    return [text for _, text in collect_sorted_rows(docs, "doc_id", "text")]
