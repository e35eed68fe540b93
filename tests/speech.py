"""Synthetic speech for tests, with each character encoded as one tone."""

import random

import numpy as np
from pyspark.sql import DataFrame

from speechprep.functions.signal import log_mel
from speechprep.recognizer.model import quantize_features
from tests import brute_force
from tests.helpers import SMALL_VOCAB, make_df, tone

# The accented voice swaps the standard frequencies of 'a' and 'b'.
STANDARD_FREQUENCIES = {" ": 0, "a": 500, "b": 1500, "c": 3000}
ACCENT_FREQUENCIES = STANDARD_FREQUENCIES | {
    "a": STANDARD_FREQUENCIES["b"],
    "b": STANDARD_FREQUENCIES["a"],
}

UNALIGNABLE_ROW = 99


def spoken(text, voice=STANDARD_FREQUENCIES, rate=16_000):
    return np.concatenate([tone(voice[char], 0.05, rate) for char in f" {text} "])


def heard(recognizer, text, voice=STANDARD_FREQUENCIES):
    return recognizer.transcribe(quantize_features(log_mel(spoken(text, voice))))


def texts(n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(["ac", "cb", "c", "cacbc"], k=3)) for _ in range(n)]


def examples(spark, n, voice=STANDARD_FREQUENCIES) -> DataFrame:
    rows = [
        (row_no, quantize_features(log_mel(spoken(text, voice))), text)
        for row_no, text in enumerate(texts(n, seed=0))
    ]
    return make_df(spark, rows, "row_no bigint, levels binary, text string")


def make_accent_samples(spark) -> DataFrame:
    """Build accented samples (8 validation, 40 training), plus one whose transcript is too long for its audio."""
    encode = brute_force.make_encoder(SMALL_VOCAB)
    utterances = [
        (row_no, text, spoken(text, ACCENT_FREQUENCIES))
        for row_no, text in enumerate(texts(48, seed=2))
    ]
    utterances.append((UNALIGNABLE_ROW, "ac" * 50, spoken("a")))
    rows = [
        (
            "train" if row_no >= 8 else "validation",
            row_no,
            encode(text),
            len(features := log_mel(audio)),
            features.tolist(),
        )
        for row_no, text, audio in utterances
    ]
    schema = "split string, row_no bigint, labels array<int>, n_frames int, features array<array<float>>"
    return make_df(spark, rows, schema)
