import os
from pathlib import Path

import pytest

from speechprep.operators.tokenizer import Tokenizer
from speechprep.recognizer.training import train
from speechprep.runtime.session import build_session
from tests.helpers import SMALL_VOCAB, make_df
from tests.odd_corpus import EdgeCaseGenerator, write_corpus
from tests.speech import examples


@pytest.fixture(scope="session")
def spark():
    # Keep AQE from coalescing small shuffles into one partition, so tests exercise partition boundaries.
    session = build_session(
        "speechprep-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.default.parallelism": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.codegen.fallback": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd"), EdgeCaseGenerator(1).tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), {"vocab": SMALL_VOCAB})


@pytest.fixture(scope="session")
def model(spark):
    """Train a recognizer on synthetic speech."""
    return train(examples(spark, 20))


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.load(make_df(spark, SMALL_VOCAB, "vocab"))
