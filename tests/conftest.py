import pytest

from platewise import settings
from platewise.operators.lexicon import compile_lexicon
from platewise.session import build_session
from platewise.sources.tables import WordTables
from tests import awkward_data, tiny_lexicon
from tests.support import data_folder

# Thresholds low enough that a few hundred rows exercise every code path for large or skewed data.
TIGHT_LIMITS = {
    settings.SMALL_INPUT_BYTES: 0,
    settings.BROADCAST_BYTES: 0,
    settings.ROWS_PER_TASK: 20,
    settings.GATHERED_ROWS: 20,
    settings.PAIR_TILE_SIDE: 7,
    settings.LONG_HISTORY: 12,
    settings.BUSY_BUSINESS: 12,
    settings.COMMON_ELEMENT: 4,
    settings.SHELF_WIDTH: 5,
    settings.TILE_ROWS: 30,
    settings.PANEL_WIDTH: 3,
    settings.INLINE_WORDS: 3,
}
# Thousands of short queries fill the JVM's default code cache.
JVM_OPTIONS = "-XX:+UseParallelGC -Xms4g -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "platewise tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark):
    """A session that treats any input as large: nothing is broadcast and hot keys are split."""
    session = spark.newSession()
    for setting, value in TIGHT_LIMITS.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_data.write(
        str(tmp_path_factory.mktemp("awkward")), awkward_data.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """A data directory with lexicon tables but no businesses, reviews or traffic."""
    return awkward_data.write(
        str(tmp_path_factory.mktemp("empty")), tiny_lexicon.TABLES
    )


@pytest.fixture(scope="session")
def setups(spark, tight_spark, sample_dir, awkward_dir, empty_dir):
    """The Spark session and data directory for each test scenario."""
    return {
        "sample": (spark, sample_dir),
        "awkward": (tight_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(params=["sample", "awkward"])
def setup(request, setups):
    return setups[request.param]


@pytest.fixture(params=["spark", "tight_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def lexicon(spark, empty_dir):
    return compile_lexicon(WordTables.read(spark, empty_dir))
