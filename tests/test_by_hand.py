"""Tests queries against hand-computed results on a small synthetic corpus."""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from speechprep.queries import (
    audio,
    cache,
    datasets,
    downloads,
    manifest,
    runs,
    samples,
    scores,
    streams,
    tokens,
)
from tests.helpers import SMALL_VOCAB, assert_same_rows, wav
from tests.odd_corpus import INFINITY, NAN, write_corpus

TOKEN_IDS = {row["token"]: row["token_id"] for row in SMALL_VOCAB}
A, AB, BOS, EOS, PAD = (
    TOKEN_IDS[token] for token in (" a", " ab", "<bos>", "<eos>", "<pad>")
)


def at(minute: int) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minute)


def silence(seconds: float, rate: int) -> bytes:
    return wav(np.zeros(int(seconds * rate)), rate)


TABLES = {
    "manifest": [
        (1, "a", 1, "gs://b/hq_data/hi/a.wav", None, 1.0),
        (2, "a", 1, None, None, 0.99),
        (3, "v", 2, "gs://b/lost", "gs://b/hq_data/hi/old.json", NAN),
        (4, "v", None, "https://storage.example.com/b/hq_data/hi/a.wav", " ", 7200.0),
        (5, "v", 2, "gs://b/lost", "gs://b/t.json", 0.0),
        (6, "e", 1, "gs://c/denied", None, 5.0),
        (7, "7", 1, "gs://b/t.json", "nonsense", 2.0),
        (8, None, 1, "gs://b/t.json", None, 3600.0),
        (9, "h", 1, None, None, 2.0),
        (10, "c", 1, None, None, None),
        (11, "n", 1, None, None, -1.0),
    ],
    "bucket_objects": [
        ("b", "hq/hi/a.wav", b"12345"),
        ("b", "hq_data/hi/old.json", b"{}"),
        ("b", "t.json", b"[]"),
        ("c", "denied", None),
    ],
    "cache_files": [
        ("a.wav", at(10), silence(1, 8000)),
        ("a_audio.wav", at(5), silence(30, 1000)),
        ("a_trans.json", at(60), b'["one two"]'),
        ("v_audio.wav", at(120), silence(0.5, 8000)),
        ("v_transcription.json", at(59), b'{"text": "x"}'),
        ("e.wav", at(0), b""),
        ("e_audio.wav", at(0), silence(31, 1000)),
        ("e_trans.json", at(0), b'["w"]'),
        ("7.WAV", at(0), silence(1, 8000)),
        ("007.wav", at(0), b""),
        ("7_trans.json", at(0), b'["w"]'),
        *((f"{name}.wav", at(0), b"bad") for name in "hcn"),
        ("c_trans.json", at(0), b'["cut'),
        ("n_trans.json", at(0), b'{"text": ""}'),
    ],
    "eval_utterances": [
        (1, "hi_in", "test", "male", "a b c d", ([0.5] * 8, 16)),
        (2, "hi_in", "test", None, "\xc9 b", ([0.5], 0)),
        (3, "HI_IN", "test", "male", "", None),
        (4, "hi_in", "test", "male", None, None),
    ],
    "test_predictions": [
        (1, "baseline", 1, "a x c", at(0)),
        (2, "baseline", 2, "\xc9 b", at(0)),
        (3, "tuned", 1, "retried", at(9)),
        *[(4, "tuned", 1, " a b c d", at(0))] * 2,
        (5, "tuned", 2, "é\xa0B", at(0)),
        (6, "tuned", 99, "a", at(0)),
        (7, "tuned", 3, None, at(0)),
    ],
    "val_predictions": [
        (1, 100, 1, [A, AB, EOS], [BOS, A, AB, -100], at(0)),
        *[(1, 200, 1, [A, PAD, -100], [BOS, A, AB, -100], at(1))] * 2,
        (1, 200, 3, None, [A, -100, A], at(5)),
        (1, 400, 1, [A] * 225, [BOS, A, AB, -100], at(2)),
        (1, 400, 99, [EOS], None, at(3)),
        (2, 200, 99, [AB], [A], at(4)),
        (2, 400, 99, [5], [A], at(6)),
        (2, 600, 1, [A], [], at(7)),
        (2, 600, 99, [], [], at(7)),
    ],
    "trainer_log": [
        (1, 1, 100, 4.0, 0.1, at(0)),
        (2, 1, 200, 3.0, 0.2, at(1)),
        (3, 1, 400, NAN, 0.3, at(3)),
        (4, 1, 200, 2.5, 0.3, at(60)),
        *[(5, 1, 400, 2.0, 0.3, at(62))] * 2,
        (6, 1, 600, None, NAN, at(64)),
        (7, 2, 100, INFINITY, 0.5, at(0)),
        (8, 3, 2000, 1.0, 0.4, at(0)),
    ],
    "vocab": SMALL_VOCAB,
}

USAGE = {
    "used": [f"{name}{suffix}" for name in "aecn" for suffix in (".wav", "_trans.json")]
    + ["v_audio.wav", "v_transcription.json"],
    "shadowed": ["a_audio.wav", "e_audio.wav"],
    "unpaired": ["7_trans.json", "h.wav"],
    "unlisted": ["7.WAV", "007.wav"],
}
EVALUATIONS = [
    ((1, 100, 1, 0, 2, 0.0), 0.0, at(0)),
    ((1, 200, 2, 3, 4, 0.75), 0.0, at(5)),
    ((1, 400, 1, 224, 2, 112.0), 0.0, at(2)),
    ((2, 200, 1, 1, 1, 1.0), 1.0, at(4)),
    ((2, 400, 1, 1, 1, 1.0), 1.0, at(6)),
    ((2, 600, 2, 1, 0, None), 1.0, at(7)),
]

EXPECTED = {
    manifest.url_repair_gain: [
        ("b", 8, 3, 2, 1, 2),
        ("c", 1, 0, 0, 0, 1),
        ("", 13, 0, 0, 0, 13),
    ],
    downloads.transfer_pending: [
        ("v.wav", "audio", 3, ["gs://b/lost", "gs://b/hq/hi/a.wav"]),
        ("v_trans.json", "transcript", 2, ["gs://b/hq/hi/old.json", "gs://b/t.json"]),
        ("7.wav", "audio", 1, ["gs://b/t.json"]),
    ],
    downloads.transfer_summary: [
        ("audio", 10, 4, 3, 2, 1, 5, 7),
        ("transcript", 10, 7, 1, 1, 1, 2, 2),
        ("all", 20, 11, 4, 3, 2, 7, 9),
    ],
    downloads.download_retry: [
        (3, "audio", "v.wav", "gs://b/lost", "no_object", 4),
        (3, "transcript", "v_trans.json", "gs://b/hq/hi/old.json", "no_object", 5),
    ],
    cache.cache_audit: [
        *(
            (row_no, name, f"{name}.wav", "match", f"{name}.wav")
            for row_no, name in zip((1, 2, 6, 9, 10, 11), "aaehcn")
        ),
        *((row_no, "v", "v.wav", "variant", "v_audio.wav") for row_no in (3, 4, 5)),
        (7, "7", "7.wav", "missing", None),
        (8, None, None, "missing", None),
    ],
    cache.cache_audit_summary: [(16, 9, "007.wav", 6, 3, 2)],
    cache.cache_file_usage: [
        (name, status) for status, names in USAGE.items() for name in names
    ],
    cache.locate_pairs: [
        *(
            (row_no, name, f"{name}.wav", f"{name}_trans.json")
            for row_no, name in zip((1, 2, 6, 10, 11), "aaecn")
        ),
        *((row_no, "v", "v_audio.wav", "v_transcription.json") for row_no in (3, 4, 5)),
    ],
    samples.sample_funnel: [
        (1, "no_id", 1, 1.0),
        (2, "no_audio", 1, 2 / 3600),
        (3, "no_transcript", 1, 2 / 3600),
        (4, "corrupt_transcript", 1, 0.0),
        (5, "empty_transcript", 1, 0.0),
        (6, "too_short", 2, 0.99 / 3600),
        (7, "bad_audio", 1, 5 / 3600),
        (8, "kept", 3, 7201 / 3600),
    ],
    samples.split_counts: [(11, 6, 3, 2, 1, 1)],
    samples.corpus_hours: [
        (1, 2, 2, 0, 6 / 3600, 3),
        (2, 1, 1, 1, 0.0, 1),
        (None, 1, 1, 0, 2.0, 1),
    ],
    samples.duration_audit: [
        (1, 1.0, 1.0, 0.0, "right"),
        (2, 0.99, 1.0, -0.01, "wrongly_dropped"),
        (3, None, 0.5, None, "wrongly_kept"),
        (4, 7200.0, 0.5, 7199.5, "wrongly_kept"),
        (5, 0.0, 0.5, -0.5, "right"),
    ],
    audio.window_truncation: [
        (8000, 2, 0, 1.5, 0.0, 58.5),
        (1000, 2, 1, 60.0, 1.0, 0.0),
    ],
    tokens.label_unmask: [
        *((1, step, 1, [BOS, A, AB, PAD], 1) for step in (100, 200, 400)),
        (1, 200, 3, [A, PAD, A], 1),
        (1, 400, 99, None, None),
        *((2, step, 99, [A], 0) for step in (200, 400)),
        *((2, 600, row_no, [], 0) for row_no in (1, 99)),
    ],
    datasets.padding_overhead: [(1, 3, 11, 1, 1, 1 / 12), (2, 3, 2, 0, 0, 0.0)],
    datasets.benchmark_slice: [
        (1, "male", "a b c d", 16, 8, 0.5),
        (2, None, "\xc9 b", 0, 1, None),
        (4, "male", None, None, None, None),
    ],
    scores.wer_by_slice: [
        ("baseline", "lang", "hi_in", 2, 2, 6, 100 / 3, 0.0),
        ("baseline", "split", "test", 2, 2, 6, 100 / 3, 0.0),
        ("baseline", "gender", "male", 1, 2, 4, 50.0, 0.0),
        ("baseline", "gender", "unknown", 1, 0, 2, 0.0, 0.0),
        ("tuned", "lang", "hi_in", 2, 2, 6, 100 / 3, 0.0),
        ("tuned", "lang", "HI_IN", 1, 0, 0, None, None),
        ("tuned", "split", "test", 3, 2, 6, 100 / 3, 0.0),
        ("tuned", "gender", "male", 2, 0, 4, 0.0, 50.0),
        ("tuned", "gender", "unknown", 1, 2, 2, 100.0, -100.0),
    ],
    scores.wer_normalized: [("baseline", 1 / 3, 1 / 3, 0), ("tuned", 1 / 3, 0.0, 1)],
    scores.model_head_to_head: [("tuned", 1, 0, 1, 0.0, 2, 2)],
    scores.prediction_coverage: [
        ("baseline", 2, 0, 0, 0, 0, 2, 2),
        ("tuned", 6, 1, 1, 1, 1, 2, 1),
    ],
    runs.validation_wer_curve: [
        (*metrics, best_wer) for metrics, best_wer, _ in EVALUATIONS
    ],
    runs.select_checkpoints: [
        (1, 200, 0.75, 400, 112.0, 2),
        (2, 200, 1.0, 400, 1.0, 2),
    ],
    runs.best_checkpoint: [(1, 200, 0.3, 3, True), (3, 2000, 0.4, 1, False)],
    runs.training_run_summary: [
        (1, "unfinished", 600, 1, 4.0, 2.0, None, 0.6, 1400 * 0.6 / 3600),
        (2, "diverged", 100, 0, None, None, 100, None, None),
        (3, "finished", 2000, 0, 1.0, 1.0, None, None, None),
    ],
    runs.wer_by_speaker: [(1, 2, 2, 225, 2, 112.5), (None, 1, 1, 0, 0, None)],
    runs.hardest_samples: [
        (1, 1, "a", 4, 226 / 6, 0),
        (2, 3, "v", 1, 1.0, 2),
        (3, 99, None, 3, 1.0, 0),
    ],
    runs.generation_limit_hits: [
        (100, 1, 0, 0, 0, 3.0),
        (200, 3, 1, 0, 0, 1.0),
        (400, 3, 0, 1, 2, 227 / 3),
        (600, 2, 0, 0, 1, 0.5),
    ],
    streams.stream_tasks: [
        ("a.wav", "audio", 1, "gs://b/hq/hi/a.wav"),
        ("v.wav", "audio", 3, "gs://b/lost"),
        ("v_trans.json", "transcript", 3, "gs://b/hq/hi/old.json"),
        ("e.wav", "audio", 6, "gs://c/denied"),
        ("7.wav", "audio", 7, "gs://b/t.json"),
        ("7_trans.json", "transcript", 7, "nonsense"),
    ],
    streams.stream_download: [
        ("v.wav", 4, "gs://b/hq/hi/a.wav", 5, hashlib.sha256(b"12345").hexdigest()),
        ("v_trans.json", 5, "gs://b/t.json", 2, hashlib.sha256(b"[]").hexdigest()),
        ("7.wav", 7, "gs://b/t.json", 2, hashlib.sha256(b"[]").hexdigest()),
    ],
    streams.stream_cache_progress: [
        (at(0), "audio", 8, 2, 16_044 + 60_044 + 62_044 + 9),
        (at(0), "transcript", 5, 0, 40),
        (at(0), "other", 1, 0, 16_044),
        (at(60), "transcript", 1, 0, 11),
        (at(120), "audio", 1, 0, 8044),
    ],
    streams.stream_pairs_ready: [
        ("a", at(5), at(60), at(60), 3300.0),
        ("v", at(120), at(59), at(120), 3660.0),
        *((name, at(0), at(0), at(0), 0.0) for name in "ecn"),
    ],
    streams.stream_validation_wer: [
        (*metrics, latest_timestamp) for metrics, _, latest_timestamp in EVALUATIONS
    ],
}
EXCLUDED_COLUMNS = {
    downloads.download_retry: ["message"],
    cache.cache_file_usage: ["n_bytes"],
}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory, request):
    """Run the selected cases concurrently, since planning dominates the runtime of small queries."""
    folder = write_corpus(tmp_path_factory.mktemp("by_hand"), TABLES)

    def assert_expected_rows(query):
        result_df = query(spark, folder).drop(*EXCLUDED_COLUMNS.get(query, []))
        assert_same_rows(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[query]],
        )

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(assert_expected_rows, query)
            for query in selected_queries
        }


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(comparisons, query):
    comparisons[query].result()
