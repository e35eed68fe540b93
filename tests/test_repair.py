"""Tests for cache repair. All corrupt files are synthetic."""

import hashlib

import pytest
from pyspark.errors import PySparkException

from speechprep.errors import InputError
from speechprep.plans.repair import repair_cache
from speechprep.runtime.folder import Folder
from speechprep.sources.stores import FileStore, TableStore
from tests.helpers import (
    collect_by_key,
    read_folder_contents,
    populate_folder,
    make_df,
    tone,
    wav,
)

SOUND = wav(tone(440, 0.01))
OTHER = wav(tone(880, 0.01))
TEXT = b'["hello"]'
OBJECTS = {
    "b/hq/hi/sound": SOUND,
    "b/other": OTHER,
    "b/cut": SOUND[:-1],
    "b/text": TEXT,
    "b/blank": b'[""]',
}

MANIFEST = [
    (1, "1", None, "gs://b/lost", "gs://b/other"),
    (2, "1", None, "gs://b/cut", "gs://b/blank"),
    (3, "1", None, " https://storage.example.com/b/hq_data/hi/sound", "gs://b/text"),
    (4, "1", None, "gs://b/other", "gs://b/text"),
    (5, "2", None, "gs://b/text", None),
    (6, "3", None, "gs://b/other", "gs://b/text"),
    (7, "4", None, "gs://b/other", "gs://b/text"),
    (8, "../1", None, "gs://b/other", "gs://b/text"),
]

CORRUPT_FILES = {
    "1.wav": SOUND[:-2],
    "1_trans.json": b'["hel',
    "2.wav": b"<html>",
    "2_trans.json": b"{}",
    "3.wav": wav([]),
}
UNCHANGED_FILES = {"4.wav": SOUND, "1_audio.wav": b"", "unlisted.wav": b""}
REPLACED_FILES = {"1.wav": SOUND, "1_trans.json": TEXT, "3.wav": OTHER}


@pytest.fixture
def cache(spark, tmp_path):
    return Folder.at(
        spark, populate_folder(tmp_path / "cache", CORRUPT_FILES | UNCHANGED_FILES)
    )


@pytest.fixture
def repair(spark, cache, tmp_path):
    file_store = FileStore.at(spark, populate_folder(tmp_path / "store", OBJECTS))

    def run_repair(store=file_store, folder=cache, quarantine="quarantine"):
        quarantine_folder = Folder.at(spark, f"{tmp_path}/{quarantine}")
        return repair_cache(
            make_df(spark, MANIFEST, "manifest"),
            store,
            folder,
            quarantine_folder,
            f"{tmp_path}/out",
        )

    return run_repair


@pytest.mark.parametrize("is_table", [False, True])
def test_repair_replaces_corrupt_files_and_is_idempotent(
    spark, repair, tmp_path, is_table
):
    rows = [(*path.split("/", 1), content) for path, content in OBJECTS.items()]
    store_kwargs = (
        {"store": TableStore(make_df(spark, rows, "bucket_objects"))}
        if is_table
        else {}
    )
    repairs = collect_by_key(repair(**store_kwargs), "file_name")

    assert {
        name: (row["damage"], row["outcome"], row["source_row"])
        for name, row in repairs.items()
    } == {
        "1.wav": ("cut_off", "replaced", 3),
        "1_trans.json": ("corrupt", "replaced", 3),
        "2.wav": ("bad", "unrepaired", None),
        "2_trans.json": ("empty", "unrepaired", None),
        "3.wav": ("empty", "replaced", 6),
    }
    cache_contents = read_folder_contents(tmp_path / "cache")
    assert cache_contents == CORRUPT_FILES | UNCHANGED_FILES | REPLACED_FILES
    assert all(
        row["sha256"] == hashlib.sha256(cache_contents[name]).hexdigest()
        for name, row in repairs.items()
    )
    assert read_folder_contents(tmp_path / "quarantine") == {
        name: CORRUPT_FILES[name] for name in REPLACED_FILES
    }
    assert set(
        collect_by_key(spark.read.parquet(f"{tmp_path}/out/still_damaged"), "file_name")
    ) == {"2.wav", "2_trans.json"}

    assert collect_by_key(repair(**store_kwargs), "file_name") == {
        name: repairs[name] for name in ("2.wav", "2_trans.json")
    }
    assert read_folder_contents(tmp_path / "cache") == cache_contents


def test_interrupted_repair_preserves_original_files_without_data_loss(
    repair, cache, tmp_path
):
    class PartialWriteFolder(Folder):
        def write(self, name, content):
            super().write(name, content[:4])
            raise RuntimeError("killed")

    populate_folder(tmp_path / "quarantine", {"3.wav": b"from an earlier repair"})
    with pytest.raises(PySparkException, match="killed"):
        repair(folder=PartialWriteFolder(cache.fs, cache.root, cache.path))
    assert read_folder_contents(tmp_path / "cache").items() >= CORRUPT_FILES.items()

    repair()
    assert (
        read_folder_contents(tmp_path / "cache")
        == CORRUPT_FILES | UNCHANGED_FILES | REPLACED_FILES
    )
    quarantined_contents = {
        path.read_bytes() for path in (tmp_path / "quarantine").rglob("3.wav")
    }
    assert quarantined_contents == {b"from an earlier repair", CORRUPT_FILES["3.wav"]}


def test_file_is_not_replaced_when_quarantine_fails(spark, repair, cache, tmp_path):
    populate_folder(tmp_path / "quarantine", {"1.wav/in the way": b""})
    assert collect_by_key(repair(), "file_name")["1.wav"]["outcome"] == "unrepaired"
    assert cache.read("1.wav") == CORRUPT_FILES["1.wav"]
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/out/still_damaged"), "file_name"
    )["1.wav"]["error"]
    with pytest.raises(InputError, match="another folder"):
        repair(quarantine="cache")


def test_file_without_read_permission_is_reported_and_unchanged(repair, cache):
    class PermissionDeniedFolder(Folder):
        def open(self, name):
            if name == "4.wav":
                raise PermissionError(name)
            return super().open(name)

    row = collect_by_key(
        repair(folder=PermissionDeniedFolder(cache.fs, cache.root, cache.path)),
        "file_name",
    )["4.wav"]
    assert list(row.values()) == [
        "4.wav",
        "audio",
        "bad",
        "unrepaired",
        None,
        len(SOUND),
        None,
    ]
    assert cache.read("4.wav") == SOUND
