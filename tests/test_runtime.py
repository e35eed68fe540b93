import os
from types import SimpleNamespace

import pytest

from speechprep.errors import InputError
from speechprep.runtime.scratch import (
    checkpoint,
    create_scratch_dir,
    get_shared_root,
    stage,
)
from speechprep.runtime.session import overridden, parallelism, set_defaults
from speechprep.sources.snapshot import Snapshot
from speechprep.sources.tables import write_table
from tests.helpers import populate_folder
from tests.odd_corpus import write_corpus


def fake_cluster_session(settings):
    """Return a stub SparkSession for a YARN cluster with only two cores allocated so far."""
    context = SimpleNamespace(
        master="yarn",
        defaultParallelism=2,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda _: None,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_root(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_root(fake_cluster_session({}))


def test_parallelism_uses_shuffle_partitions_during_cluster_startup():
    assert (
        parallelism(fake_cluster_session({"spark.sql.shuffle.partitions": "4000"}))
        == 4000
    )


def test_scratch_dirs_are_unique_and_under_shared_root(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_root(spark))


def test_checkpoint_can_be_joined_to_its_source(spark):
    df = spark.range(6).selectExpr("id % 2 AS key")
    assert (
        df.join(checkpoint(df).groupBy("key").count(), "key")
        .filter("count = 3")
        .count()
        == 6
    )


def test_set_defaults_preserves_user_config(spark):
    assert set_defaults(spark, {"spark.sql.shuffle.partitions": "3"}) == []
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_reading_and_staging_preserve_session_config(spark, empty_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert stage(Snapshot(session, empty_dir)["vocab"], "test").count() == 16
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name",
    ["1.wav", "speaker1/a.wav", "_notes", "part-1.txt", "id=0/a.wav", "key=0/_SUCCESS"],
)
def test_write_table_rejects_directory_with_non_table_files(spark, tmp_path, name):
    with pytest.raises(InputError, match="holds other files"):
        write_table(
            spark.range(1).selectExpr("id", "1 AS value"),
            populate_folder(tmp_path / "train", {name: b"keep"}),
            ["id"],
        )
    assert (tmp_path / "train" / name).read_bytes() == b"keep"


def test_write_table_does_not_overwrite_regular_file(spark, tmp_path):
    with pytest.raises(InputError):
        write_table(
            spark.range(1), f"{populate_folder(tmp_path, {'train': b'keep'})}/train"
        )
    assert (tmp_path / "train").read_bytes() == b"keep"


def test_write_table_overwrites_partitioned_table(spark, tmp_path):
    for n_rows in (3, 2):
        df = spark.range(n_rows).selectExpr("1 AS value", "id")
        assert write_table(df, f"{tmp_path}/table", ["id"]).count() == n_rows


def test_overridden_config_is_restored_on_exit(spark):
    original_conf = spark.conf.getAll
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.minPartitionNum": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    corpus = Snapshot(
        spark, write_corpus(tmp_path, {"cache_files": [("../escaped", None, b"")]})
    )
    with pytest.raises(Exception, match="not a plain file name"):
        corpus.unpack_files("cache_files", f"{tmp_path}/cache")
    assert "escaped" not in os.listdir(tmp_path)
