import logging
import os
from dataclasses import replace

import pytest
from pyarrow import fs as pafs
from pyspark.errors import PySparkException

from speechprep.plans import download
from speechprep.plans.assemble import download_and_assemble
from speechprep.plans.download import download_corpus, fetch_objects
from speechprep.runtime.folder import Folder, get_temp_name
from speechprep.sources.stores import FileStore, TableStore
from tests.helpers import collect_by_key, read_folder_contents, populate_folder, make_df

OBJECTS = {
    "b/hq/hi/one": b"first",
    "b/two": b"second",
    "b/empty": b"",
    "b/text": b'["hello"]',
}

MANIFEST = [
    (1, "1", None, "gs://b/lost", "gs://b/text"),
    (2, "1", None, " https://storage.example.com/b/hq_data/hi/one", None),
    (3, "1", None, "gs://b/two", "gs://b/lost"),
    (4, "old", None, "gs://b/two", "gs://b/empty"),
    (5, "../up", None, "gs://b/two", " "),
    (6, "2", None, "gs://b/../../secret", "gs://b/hq"),
    (7, None, None, "gs://b/two", "gs://b/two"),
]

INITIAL_CACHE = {"old.wav": b""}
EXPECTED_CACHE = {
    "old.wav": b"",
    "old_trans.json": b"",
    "1.wav": b"first",
    "1_trans.json": b'["hello"]',
}


@pytest.fixture
def manifest(spark):
    return make_df(spark, MANIFEST, "manifest")


@pytest.fixture
def cache(spark, tmp_path):
    return Folder.at(spark, populate_folder(tmp_path / "cache", INITIAL_CACHE))


@pytest.fixture
def mirror(spark, tmp_path):
    populate_folder(tmp_path, {"secret": b"a made-up file outside the store"})
    return FileStore.at(spark, populate_folder(tmp_path / "store", OBJECTS))


@pytest.fixture(params=["table", "mirror"])
def store(spark, mirror, request):
    rows = [(*path.split("/", 1), content) for path, content in OBJECTS.items()]
    return (
        mirror
        if request.param == "mirror"
        else TableStore(make_df(spark, rows, "bucket_objects"))
    )


def collect_statuses(outcomes_df, kind):
    return [
        row.status
        for row in sorted(outcomes_df.filter(outcomes_df.kind == kind).collect())
    ]


def test_download_populates_cache_and_is_idempotent(
    spark, manifest, store, cache, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "speechprep")
    outcomes_df, _ = download_corpus(manifest, store, cache, f"{tmp_path}/report")
    assert collect_statuses(outcomes_df, "audio") == [
        "failed",
        "fetched",
        "cached",
        "cached",
        "failed",
        "failed",
    ]
    assert collect_statuses(outcomes_df, "transcript") == [
        "fetched",
        "no_url",
        "cached",
        "fetched",
        "no_url",
        "failed",
    ]
    assert read_folder_contents(tmp_path / "cache") == EXPECTED_CACHE
    assert "6 of 12 files are ready" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/report/failed_urls").count() == 4

    written_at = (tmp_path / "cache" / "1.wav").stat().st_mtime_ns
    rerun_df, _ = download_corpus(manifest, store, cache, f"{tmp_path}/report")
    assert rerun_df.filter("status = 'fetched'").isEmpty()
    assert (tmp_path / "cache" / "1.wav").stat().st_mtime_ns == written_at


def test_interrupted_download_resumes(manifest, mirror, cache, tmp_path):
    class FailingFolder(Folder):
        def write(self, name, content):
            if content == b"first":
                super().write(name, content[:2])
                raise RuntimeError("killed")
            super().write(name, content)

    with pytest.raises(PySparkException, match="killed"):
        download_corpus(
            manifest,
            mirror,
            FailingFolder(cache.fs, cache.root, cache.path),
            f"{tmp_path}/report",
        )
    assert cache.size("1.wav") is None
    assert b"fi" in read_folder_contents(tmp_path / "cache").values()

    download_corpus(manifest, mirror, cache, f"{tmp_path}/report")
    assert read_folder_contents(tmp_path / "cache") == EXPECTED_CACHE


def test_failed_write_is_cleaned_up_and_download_continues(
    manifest, mirror, cache, tmp_path
):
    populate_folder(tmp_path / "cache", {"1.wav/in the way": b""})
    outcomes_df, failures_df = download_corpus(
        manifest, mirror, cache, f"{tmp_path}/report"
    )
    assert collect_statuses(outcomes_df, "audio")[:3] == ["failed"] * 3
    causes = dict(
        failures_df.filter("file_name = '1.wav'")["row_no", "cause"].collect()
    )
    assert causes == {1: "no_object", 2: "unwritable", 3: "unwritable"}
    assert set(read_folder_contents(tmp_path / "cache")) == set(EXPECTED_CACHE) - {
        "1.wav"
    }


def make_flaky_store(
    mirror: FileStore, error: OSError, n_failures: int, max_attempts: int
) -> FileStore:
    """Return a copy of `mirror` that raises `error` on the first `n_failures` requests for the object 'one'."""

    class FlakyFileSystem:
        n_asked = 0

        def get_file_info(self, path):
            return mirror.fs.get_file_info(path)

        def open_input_file(self, path):
            self.n_asked += path.endswith("/one")
            if path.endswith("/one") and self.n_asked <= n_failures:
                raise error
            return mirror.fs.open_input_file(path)

    return replace(
        mirror, fs=FlakyFileSystem(), n_tries=max_attempts, first_pause_seconds=0
    )


@pytest.mark.parametrize(
    ("error", "n_failures", "cause"),
    [
        (TimeoutError("slow"), 2, None),
        (TimeoutError("slow"), 3, "unavailable"),
        (OSError("ACCESS_DENIED"), 1, "denied"),
        (FileNotFoundError("vanished"), 1, "no_object"),
    ],
)
def test_retries_only_transient_errors(
    manifest, mirror, cache, tmp_path, error, n_failures, cause
):
    _, failures_df = download_corpus(
        manifest,
        make_flaky_store(mirror, error, n_failures, 3),
        cache,
        f"{tmp_path}/report",
    )
    failure_rows = failures_df.filter("row_no = 2")[
        "cause", "message", "recovered_by"
    ].collect()
    assert failure_rows == ([(cause, repr(error), 3)] if cause else [])
    assert cache.read("1.wav") == (b"second" if cause else b"first")


def test_reports_failure_causes_across_multiple_passes(
    spark, store, cache, tmp_path, monkeypatch
):
    monkeypatch.setattr(download, "URLS_PER_PASS", 2)
    urls = [
        "b/two",
        "gs://b/",
        "gs://other/two",
        "gs://b/hq",
        "gs://b/two",
        "gs://b/empty",
        "b/two",
    ]
    rows = [(row_no, "1", None, url) for row_no, url in enumerate(urls)] + [
        (9, "a/b", None, "gs://b/two")
    ]
    _, failures_df = download_corpus(
        make_df(spark, rows, "manifest"), store, cache, f"{tmp_path}/report"
    )
    assert sorted(failures_df["row_no", "cause", "recovered_by"].collect()) == [
        *(
            (row_no, cause, 4)
            for row_no, cause in enumerate(
                ["bad_url", "bad_url", "no_bucket", "no_object"]
            )
        ),
        (9, "bad_name", None),
    ]


def test_both_stores_report_same_cause_for_invalid_paths(spark, store):
    expected = {
        **dict.fromkeys(
            ["gs://b/hq//hi/one", "gs://b/hq/", "gs://b/./two", "gs://b/../b/two"],
            "no_object",
        ),
        **dict.fromkeys(
            ["gs://b/two/", "gs://b/two/more", "gs://b/\0", "gs://b/" + "x" * 5000],
            "no_object",
        ),
        **dict.fromkeys(
            [
                "gs://../secret",
                "gs://./b/two",
                "gs://B/two",
                "gs://" + "x" * 300 + "/two",
            ],
            "no_bucket",
        ),
        **dict.fromkeys(["gs:///b/two", "gs://b", "GS://b/two"], "bad_url"),
    }
    requests_df = make_df(
        spark,
        [(url, 0, url) for url in expected],
        "file_name string, row_no bigint, url string",
    )
    assert dict(store.fetch(requests_df)["url", "cause"].collect()) == expected


def test_fully_cached_download_does_not_access_store(manifest, cache, tmp_path):
    cache.write("old_trans.json", b"")
    outcomes_df, _ = download_corpus(
        manifest.filter("row_no = 4"), object(), cache, f"{tmp_path}/report"
    )
    assert [row.status for row in outcomes_df.collect()] == ["cached"] * 2


def test_concurrent_remote_writers_use_separate_temp_files(cache):
    class RacingFolder(Folder):
        def write(self, name, content):
            super().write(name, content)
            remote.publish("a.wav", content)

    remote = Folder(
        pafs.SubTreeFileSystem("/", pafs.LocalFileSystem()),
        cache.root.lstrip("/"),
        cache.path,
    )
    RacingFolder(remote.fs, remote.root, remote.path).publish("a.wav", b"whole")
    assert sorted(os.listdir(cache.root)) == ["a.wav", "old.wav"]
    assert cache.read("a.wav") == b"whole"


def test_publish_truncates_stale_temp_file(cache):
    cache.write(get_temp_name("a.wav"), b"left over from another object")
    cache.publish("a.wav", b"new")
    assert sorted(os.listdir(cache.root)) == ["a.wav", "old.wav"]
    assert cache.read("a.wav") == b"new"


def test_fetching_raw_urls_writes_one_file_per_successful_url(
    spark, manifest, store, tmp_path
):
    outcomes_df = fetch_objects(
        manifest, store, Folder.at(spark, f"{tmp_path}/objects"), f"{tmp_path}/report"
    )
    assert collect_statuses(outcomes_df, "transcript") == [
        "fetched",
        "invalid",
        "failed",
    ] * 2 + ["fetched"]
    assert set(read_folder_contents(tmp_path / "objects")) == set(
        collect_by_key(outcomes_df.filter("status = 'fetched'"), "file_name")
    )
    assert spark.read.parquet(f"{tmp_path}/report/failed_urls").count() == 7


def test_download_and_assemble_returns_same_samples_on_rerun(
    spark, manifest, mirror, cache, tmp_path
):
    for is_new in (True, False):
        samples_df = download_and_assemble(manifest, mirror, cache, f"{tmp_path}/out")
        assert sorted(
            map(tuple, samples_df.select("row_no", "transcription", "is_new").collect())
        ) == [(row_no, "hello", is_new) for row_no in (1, 2, 3)]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_transcripts")
    assert tuple(rejected_df.first()) == (4, "old", "old_trans.json", "empty_file")
