"""Tests for transcribing a folder of recordings. The speech and corrupt files are synthetic."""

import io
import json
from itertools import pairwise

import numpy as np
import pytest

from speechprep.errors import InputError
from speechprep.functions.wav import read_header, read_samples
from speechprep.plans.recognize import compare_with_cache, transcribe_folder
from speechprep.recognizer.adapters import OptimizerState, TuningConfig
from speechprep.recognizer.recordings import find_segment_boundary
from speechprep.runtime.folder import Folder
from speechprep.sources.caches import FolderCache
from tests.helpers import (
    collect_by_key,
    populate_folder,
    make_df,
    collect_rows,
    tone,
    wav,
)
from tests.speech import spoken, texts

LONG_TEXT = " ".join(texts(170, seed=5))


@pytest.fixture
def saved(spark, model, tmp_path):
    folder = Folder.at(spark, f"{tmp_path}/saved")
    model.save(folder)
    OptimizerState.fresh(model, TuningConfig()).adapter.save(folder)
    return folder


def test_recordings_of_any_length_are_fully_transcribed(
    spark, saved, tokenizer, tmp_path
):
    audio_by_name = {
        "long.wav": (spoken(LONG_TEXT, rate=8000), 8000),
        "_short.wav": (spoken("ac cb"), 16_000),
        "silent.wav": (np.zeros(30 * 8000), 8000),
        "one sample more.wav": (np.zeros(30 * 8000 + 1), 8000),
        "slow.wav": (np.zeros(200), 1),
    }
    skipped_files = {
        "page.wav": b"<html>",
        "hollow.wav": wav([]),
        "notes.txt": b"",
        "LOUD.WAV": wav(spoken("c")),
    }
    files = {name: wav(*audio) for name, audio in audio_by_name.items()}
    recordings = Folder.at(
        spark, populate_folder(tmp_path / "in", files | skipped_files)
    )
    transcripts = collect_by_key(
        transcribe_folder(
            spark, saved, saved, tokenizer, recordings, f"{tmp_path}/out"
        ),
        "file_name",
    )

    assert {
        name: (row["n_segments"], row["hypothesis"])
        for name, row in transcripts.items()
    } == {
        "long.wav": (4, LONG_TEXT),
        "_short.wav": (1, "ac cb"),
        "silent.wav": (1, ""),
        "one sample more.wav": (2, ""),
        "slow.wav": (8, ""),
    }
    segments = collect_rows(
        spark.read.parquet(f"{tmp_path}/out/segments").orderBy("segment_no")
    )
    for name, (samples, rate) in audio_by_name.items():
        file_segments = [
            segment for segment in segments if segment["file_name"] == name
        ]
        assert (
            (file_segments[0]["start"], file_segments[-1]["end"])
            == (0, transcripts[name]["seconds"])
            == (0, len(samples) / rate)
        )
        assert all(
            previous["end"] == current["start"]
            for previous, current in pairwise(file_segments)
        )
        assert all(
            0 < segment["end"] - segment["start"] <= 30 for segment in file_segments
        )
    assert max(len(segment["pred_ids"]) for segment in segments) > 225
    undecodable_df = spark.read.parquet(f"{tmp_path}/out/undecodable_audio")
    assert dict(undecodable_df.collect()) == {"page.wav": "bad", "hollow.wav": "empty"}


def test_segment_is_split_at_silence_without_reading_whole_file():
    class ByteCountingStream(io.BytesIO):
        n_read = 0

        def read(self, size):
            self.n_read += size
            return super().read(size)

    waveform = tone(440, 560, 8000)
    waveform[int(28.5 * 8000) : int(28.6 * 8000)] = 0
    source = ByteCountingStream(wav(waveform, 8000))
    header = read_header(source)
    start, end = (
        find_segment_boundary(source, header, boundary_no, 20) for boundary_no in (1, 2)
    )
    assert 28.5 < start / 8000 < 28.6
    assert np.allclose(
        read_samples(source, header, start, end), waveform[start:end], atol=1e-4
    )
    assert source.n_read < 35 * 8000 * 2


@pytest.mark.parametrize("lacking", ["model", "adapter"])
def test_missing_model_or_adapter_raises_instead_of_training(
    spark, saved, tokenizer, tmp_path, lacking
):
    empty_folder = Folder.at(spark, populate_folder(tmp_path / "empty", {}))
    folders = (empty_folder, saved) if lacking == "model" else (saved, empty_folder)
    with pytest.raises(InputError, match=f"no {lacking}.npz"):
        transcribe_folder(spark, *folders, tokenizer, empty_folder, f"{tmp_path}/out")


def test_folder_without_recordings_returns_no_rows(spark, saved, tokenizer, tmp_path):
    assert (
        transcribe_folder(
            spark, saved, saved, tokenizer, saved, f"{tmp_path}/out"
        ).collect()
        == []
    )


def test_reference_is_full_transcript_of_first_usable_row(spark, tmp_path):
    references = {
        "1": ["ac", {"text": "cb"}],
        "2": {"text": "c"},
        "3": ["", "ac"],
        "4": ["first"],
        "4_audio": ["ac"],
    }
    files = {
        f"{key}_trans.json": json.dumps(text).encode()
        for key, text in references.items()
    }
    names = ["1.wav", "1_audio.wav", "2.wav", "3.wav", "4_audio.wav", "unlisted.wav"]
    cache = FolderCache(
        Folder.at(spark, populate_folder(tmp_path, files | dict.fromkeys(names, b"")))
    )
    manifest_df = make_df(
        spark, enumerate(["1", "2", "3", "4_audio", "4", "1", None]), "manifest"
    )
    transcripts_df = make_df(
        spark, [(name, "ac") for name in names], "file_name string, hypothesis string"
    )
    scored_df = compare_with_cache(transcripts_df, manifest_df, cache).orderBy(
        "file_name"
    )
    unscored = (None, None)
    assert scored_df["ref_chars", "char_edits"].collect() == [
        (5, 3),
        unscored,
        (1, 1),
        unscored,
        (2, 0),
        unscored,
    ]
