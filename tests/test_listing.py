"""Tests for listing folders on executors. Object store clients are stubbed and return synthetic names."""

import bisect
import hashlib
import sys
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs as pafs
from pyspark import TaskContext

from speechprep.runtime.folder import Folder
from speechprep.sources import listing
from tests.helpers import populate_folder, record_plans

EDGE_CASE_NAMES = [
    ".hidden",
    "_empty",
    "a b%20",
    "1",
    "10",
    "é",
    "रिकॉर्ड.wav",
    "😀",
    "\U0010ffff",
]
FOLDERS = {
    "numbers": [
        f"{n}{suffix}" for n in range(10_000) for suffix in (".wav", "_trans.json")
    ],
    "one long prefix": [f"recording-of-2025-03-{n:09d}.wav" for n in range(20_000)],
    "digests": [hashlib.md5(bytes(str(n), "ascii")).hexdigest() for n in range(20_000)],
    "none": [],
}


@pytest.mark.parametrize("kind", FOLDERS)
def test_range_listing_returns_each_name_once_in_few_rounds(spark, monkeypatch, kind):
    names = sorted(FOLDERS[kind] and FOLDERS[kind] + EDGE_CASE_NAMES)
    round_plans = record_plans(monkeypatch, listing, "stage")

    def list_names_after(start):
        assert TaskContext.get() is not None
        return iter(names[bisect.bisect_right(names, start) :][:101])

    listing_df = listing.list_in_ranges(spark, list_names_after, names_per_range=100)
    assert sorted(listing_df.toArrow()["file_name"].to_pylist()) == names
    # A single cursor would need 200 sequential pages of this size.
    assert len(round_plans) <= 6


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(st.text("01aé😀", min_size=1, max_size=4), min_size=2),
    st.integers(1, 5),
    st.booleans(),
)
def test_remaining_range_is_split_without_gaps_or_overlaps(
    names, n_listed, is_unbounded
):
    listed = sorted(names)[:n_listed]
    remaining = sorted(names)[n_listed:]
    ranges = listing.split_remaining_range(listed, None if is_unbounded else max(names))
    covered = [
        name
        for bounds in ranges
        for name in sorted(names)
        if bounds["after"] < name <= (bounds["up_to"] or name)
    ]
    assert covered == remaining


KEYS = [
    "cache/",
    "cache/1.wav",
    "cache/2.wav",
    "cache/3.wav",
    "cache/below/4.wav",
    "cached",
]


def list_keys(bucket, prefix, delimiter):
    assert bucket == "bucket"
    return [
        key
        for key in KEYS
        if key.startswith(prefix) and delimiter not in key.removeprefix(prefix)
    ]


def s3_package():
    def paginate(**kwargs):
        keys = list_keys(kwargs["Bucket"], kwargs["Prefix"], kwargs["Delimiter"])
        return [
            {},
            *(
                {"Contents": [{"Key": key}]}
                for key in keys
                if key > kwargs["StartAfter"]
            ),
        ]

    return SimpleNamespace(
        client=lambda _: SimpleNamespace(
            get_paginator=lambda _: SimpleNamespace(paginate=paginate)
        )
    )


def gcs_package():
    def list_blobs(bucket, prefix, delimiter, start_offset):
        return [
            SimpleNamespace(name=key)
            for key in list_keys(bucket, prefix, delimiter)
            if key >= start_offset
        ]

    return SimpleNamespace(Client=lambda: SimpleNamespace(list_blobs=list_blobs))


@pytest.mark.parametrize(
    ("kind", "package"), [("s3", s3_package), ("gcs", gcs_package)]
)
def test_object_store_listing_starts_after_given_name(
    monkeypatch, caplog, kind, package
):
    folder, (module_name, _) = (
        Folder(SimpleNamespace(type_name=kind), "bucket/cache", "cache"),
        listing.STORE_CLIENTS[kind],
    )
    monkeypatch.setitem(sys.modules, module_name, package())
    list_names_after = listing._get_sorted_lister(folder)
    assert list(list_names_after("")) == ["1.wav", "2.wav", "3.wav"]
    assert list(list_names_after("2")) == ["2.wav", "3.wav"]
    assert list(list_names_after("2.wav")) == ["3.wav"]

    monkeypatch.setitem(sys.modules, module_name, None)
    assert listing._get_sorted_lister(folder) is None
    assert module_name in caplog.text


@pytest.mark.parametrize("is_mounted", [True, False])
def test_sequential_listing_runs_on_executor(spark, tmp_path, is_mounted):
    class ExecutorOnlyFolder(Folder):
        def names(self):
            assert TaskContext.get() is not None
            return super().names()

    populate_folder(tmp_path, dict.fromkeys([*EDGE_CASE_NAMES, "below/not.wav"], b""))
    local_fs = pafs.LocalFileSystem()
    fs_and_root = (
        (local_fs, str(tmp_path))
        if is_mounted
        else (pafs.SubTreeFileSystem(str(tmp_path), local_fs), "")
    )
    listing_df = listing.list_files(
        spark, ExecutorOnlyFolder(*fs_and_root, "unknown://to/spark")
    )
    assert sorted(row.file_name for row in listing_df.collect()) == sorted(
        EDGE_CASE_NAMES
    )
