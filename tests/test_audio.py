import math
import struct
import tracemalloc

import numpy as np
import pytest

from speechprep.functions.signal import log_mel, resample
from speechprep.functions.wav import parse_header, decode_mono_samples, plain_format
from speechprep.operators.audio import describe_format, with_format
from speechprep.plans.prepare import store_waveforms
from speechprep.queries import audio as queries
from speechprep.runtime.folder import Folder
from speechprep.sources.caches import FolderCache, TableCache
from tests import brute_force
from tests.helpers import (
    collect_by_key,
    riff_chunk,
    make_files_df,
    populate_folder,
    format_chunk,
    make_df,
    riff,
    collect_rows,
    read_table_rows,
    tone,
    wav,
)

EXPECTED_SAMPLES = [-1.0, 0.0, 0.5]


def data(samples, bits):
    pcm_samples = (
        int(sample * 2 ** (bits - 1)).to_bytes(bits // 8, "little", signed=True)
        for sample in samples
    )
    return riff_chunk(b"data", b"".join(pcm_samples))


VALID_WAVS = {
    "8 bit": (
        riff(format_chunk(bits=8), riff_chunk(b"data", bytes([0, 128, 192]))),
        EXPECTED_SAMPLES,
    ),
    **{
        f"{bits} bit": (
            riff(format_chunk(bits=bits), data(EXPECTED_SAMPLES, bits)),
            EXPECTED_SAMPLES,
        )
        for bits in (16, 24, 32)
    },
    "float": (
        riff(
            format_chunk(bits=32, encoding=3),
            riff_chunk(b"data", struct.pack("<3f", *EXPECTED_SAMPLES)),
        ),
        EXPECTED_SAMPLES,
    ),
    "extensible": (
        riff(
            format_chunk(encoding=0xFFFE, extension=struct.pack("<8xH14x", 1)),
            data(EXPECTED_SAMPLES, 16),
        ),
        EXPECTED_SAMPLES,
    ),
    "stereo": (
        riff(format_chunk(channels=2), data([-1, 0.5, 0.25, 0.25], 16)),
        [-0.25, 0.25],
    ),
    "extra chunks": (
        riff(
            riff_chunk(b"JUNK", b"odd"),
            format_chunk(),
            data(EXPECTED_SAMPLES, 16),
            riff_chunk(b"LIST", b"data"),
        ),
        EXPECTED_SAMPLES,
    ),
    "cut off": (
        riff(format_chunk(), data(EXPECTED_SAMPLES, 16))[:-1],
        EXPECTED_SAMPLES[:2],
    ),
    "no frames": (riff(format_chunk(), riff_chunk(b"data", b"")), []),
}

# Deliberately malformed test inputs.
INVALID_WAVS = {
    "nothing": b"",
    "error page": b"<error>no such key</error>",
    "no data": riff(format_chunk()),
    "data first": riff(data(EXPECTED_SAMPLES, 16), format_chunk()),
    "short format": riff(riff_chunk(b"fmt ", b"\1\0\1\0"), data(EXPECTED_SAMPLES, 16)),
    "cut in the format": wav(EXPECTED_SAMPLES)[:30],
    "12 bit": riff(format_chunk(bits=12), data(EXPECTED_SAMPLES, 16)),
    "double": riff(format_chunk(bits=64, encoding=3), data(EXPECTED_SAMPLES, 64)),
    "no rate": riff(format_chunk(rate=0), data(EXPECTED_SAMPLES, 16)),
    "no channels": riff(format_chunk(channels=0), data(EXPECTED_SAMPLES, 16)),
}


@pytest.fixture(scope="module")
def decoded(data_dir):
    wav_files = [
        row
        for row in read_table_rows(data_dir, "cache_files")
        if row["file_name"].endswith(".wav")
    ]
    return {
        row["file_name"]: brute_force.decode_wav(row["content"]) for row in wav_files
    }


@pytest.mark.parametrize("name", VALID_WAVS)
def test_decodes_supported_formats(name):
    content, expected = VALID_WAVS[name]
    assert decode_mono_samples(content, parse_header(content)).tolist() == expected


@pytest.mark.parametrize("name", INVALID_WAVS)
def test_parse_header_returns_none_for_invalid_files(name):
    assert parse_header(INVALID_WAVS[name]) is None


def test_folder_and_table_caches_return_same_headers(spark, tmp_path):
    contents = {f"{name}.wav": case[0] for name, case in VALID_WAVS.items()} | {
        f"{name}.wav": INVALID_WAVS[name] for name in INVALID_WAVS
    }
    manifest = make_df(
        spark, enumerate([*VALID_WAVS, *INVALID_WAVS, "absent"]), "manifest"
    )
    folder_cache = FolderCache(Folder.at(spark, populate_folder(tmp_path, contents)))
    table_cache = TableCache(make_files_df(spark, contents))
    assert collect_by_key(
        folder_cache.inspect(manifest).audio, "file_name"
    ) == collect_by_key(table_cache.inspect(manifest).audio, "file_name")


def test_wav_decode_query_matches_reference(spark, data_dir, decoded):
    rows = collect_by_key(queries.wav_decode(spark, data_dir), "file_name")
    assert set(rows) == set(decoded)
    for name, clip in decoded.items():
        if clip is None:
            expected = ["bad", None, None, None, None, None]
        elif len(samples := clip[2]):
            expected = [
                "ok",
                *clip[:2],
                len(samples),
                np.abs(samples).max(),
                brute_force.rms(samples),
            ]
        else:
            expected = ["empty", *clip[:2], 0, None, None]
        assert list(rows[name].values())[1:] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("rate", "n"),
    [
        (8000, 800),
        (11025, 3001),
        (22050, 2205),
        (44100, 700_000),
        (44101, 5000),
        (48000, 4801),
    ],
)
def test_resampled_noise_approximates_ideal_resampling(rate, n):
    spectrum = np.fft.rfft(np.random.default_rng(rate).normal(size=n))
    samples = np.fft.irfft(spectrum * (np.fft.rfftfreq(n, 1 / rate) < 7900), n)
    result = resample(samples, rate)
    assert len(result) == math.ceil(n * 16_000 / rate)
    positions = np.linspace(0, len(result) - 1, 60).astype(int)[1:-1]
    error = result[positions] - brute_force.ideal_resampling(samples, rate, positions)
    assert brute_force.rms(error) < 0.02 * brute_force.rms(samples)


def test_resampling_edge_cases():
    assert resample(np.array(EXPECTED_SAMPLES), 16_000).tolist() == EXPECTED_SAMPLES
    assert not resample(np.zeros(100), 8000).any()
    assert [
        len(resample(np.ones(1), rate)) for rate in (8000, 48_000, 2**31 - 1)
    ] == [2, 1, 1]
    assert brute_force.rms(resample(tone(12_000, 0.5, 48_000), 48_000)) < 0.01


def test_wav_resample_query_preserves_duration_and_rms(spark, data_dir, decoded):
    clips = {name: clip for name, clip in decoded.items() if clip and len(clip[2])}
    rows = collect_by_key(queries.wav_resample(spark, data_dir), "file_name")
    assert set(rows) == set(clips)
    for name, (rate, _, samples) in clips.items():
        assert (rows[name]["source_rate"], rows[name]["n_samples"]) == (
            rate,
            math.ceil(len(samples) * 16_000 / rate),
        )
        assert rows[name]["rms"] == pytest.approx(
            brute_force.rms(samples), rel=1e-6 if rate == 16_000 else 0.02
        )


def test_stores_waveforms_and_reports_undecodable_files(spark, tmp_path):
    files_df = make_files_df(
        spark,
        {
            "a.wav": wav(tone(440, 0.5, 8000), 8000),
            "b.wav": b"",
            "c.WAV": wav(EXPECTED_SAMPLES),
        },
    )
    (row,) = collect_rows(store_waveforms(files_df, str(tmp_path)))
    assert row["sampling_rate"] == 16_000
    assert brute_force.rms(row["samples"] - tone(440, 0.5)) < 0.005
    assert collect_rows(spark.read.parquet(f"{tmp_path}/undecodable_audio")) == [
        {"file_name": "b.wav", "status": "bad"}
    ]


@pytest.mark.parametrize(
    "n", [1, 90, 160, 161, 201, 4000, 479_500, 479_990, 480_000, 500_000]
)
def test_log_mel_matches_full_window_reference(n):
    samples = np.random.default_rng(n).normal(0, 1e-5, n)
    samples[-1] = 1
    np.testing.assert_allclose(
        log_mel(samples), brute_force.log_mel(samples), atol=1e-6
    )


def test_log_mel_of_silence():
    assert log_mel(np.zeros(500)).tolist() == [[-1.5] * 80] * 4


def test_log_mel_query_matches_reference(spark, data_dir):
    frames = {}
    for row in collect_rows(queries.log_mel(spark, data_dir).orderBy("frame_no")):
        assert row["frame_no"] == len(frames.setdefault(row["utterance_id"], []))
        frames[row["utterance_id"]].append(row["mel"])
    for row in read_table_rows(data_dir, "eval_utterances"):
        if (
            row["audio"]
            and row["audio"]["samples"]
            and row["audio"]["sampling_rate"] == 16_000
        ):
            expected = brute_force.log_mel(row["audio"]["samples"])
            np.testing.assert_allclose(
                frames.pop(row["utterance_id"]), expected, atol=1e-6
            )
    assert not frames


@pytest.mark.parametrize(("n_samples", "rate"), [(4, 1), (400, 1), (5000, 40)])
def test_low_rate_resampling_uses_memory_proportional_to_output(n_samples, rate):
    samples = np.sin(np.arange(n_samples) * 0.7) * np.hanning(n_samples)
    tracemalloc.start()
    resampled = resample(samples, rate)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(resampled) == n_samples * 16_000 // rate
    assert peak_bytes < min(30 * resampled.nbytes, resampled.nbytes + 60e6)
    np.testing.assert_allclose(resampled[:: 16_000 // rate], samples, atol=1e-4)


def test_jvm_header_parsing_matches_python(spark):
    # A valid file, plus variants that deliberately corrupt each header byte.
    valid_wav = wav(tone(440, 0.01))
    corrupted_wavs = [
        valid_wav[:offset] + bytes([byte]) + valid_wav[offset + 1 :]
        for offset in range(44)
        for byte in (0, 3, 32, 255)
    ]
    contents = [
        valid_wav,
        None,
        *(valid_wav[:length] for length in (0, 43, 44, 47)),
        *corrupted_wavs,
    ]
    contents += [content for content, _ in VALID_WAVS.values()]
    files_df = make_df(spark, enumerate(contents), "id int, content binary")
    assert files_df.select(plain_format(files_df.content)).first()[0] == (
        16_000,
        1,
        160,
    )
    for file_id, row in collect_by_key(with_format(files_df), "id").items():
        expected = describe_format(parse_header(contents[file_id])) | {"id": file_id}
        assert row == {name: expected.get(name) for name in row}
