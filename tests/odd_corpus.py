"""Generate a synthetic corpus consisting mostly of edge cases, with randomly duplicated keys."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from speechprep.sources.tables import SCHEMAS
from tests.helpers import SMALL_VOCAB, make_arrow_table, tone, wav

NAN, INFINITY = float("nan"), float("inf")
KA = "\N{DEVANAGARI LETTER KA}"
NBSP = "\N{NO-BREAK SPACE}"
SMILE = "\N{SLIGHTLY SMILING FACE}"

IDS = [
    "7",
    "007",
    "7 ",
    "7_audio",
    "",
    "NA",
    "_x",
    ".x",
    "a:b*[c]%20",
    'q"u,o\nte',
    KA,
    "A",
    "a",
]
SUFFIXES = [
    ".wav",
    "_audio.wav",
    "_trans.json",
    "_transcription.json",
    ".WAV",
    ".wav.tmp",
]
PATHS = [
    f"{folder}/hi/{n}{suffix}"
    for folder in ("hq", "hq_data")
    for n in "012"
    for suffix in (".wav", ".json")
]
VALID_AUDIO_FILES = [
    wav(tone(300, 1.0)),
    wav(tone(500, 0.2, 8000), 8000),
    wav(tone(200, 30.5, 1000), 1000),
]
AUDIO_FILES = [*VALID_AUDIO_FILES, wav([]), b"", b"<error/>"]
EDGE_CASE_WAVEFORMS = [
    None,
    (None, 16_000),
    ([], 16_000),
    ([0.5], None),
    ([0.5], 0),
    ([0.5], 8000),
]
WAVEFORMS = EDGE_CASE_WAVEFORMS + [(list(tone(400, 0.1)), 16_000)] * 6
TEXT_PARTS = ["a", "b", "A", "ab", " ", " ", " ", "\t", "\r\n", NBSP, "<bos>", SMILE]
DURATIONS = [None, NAN, INFINITY, -INFINITY, -1.0, 0.0, 0.99, 1.0, 1.0, 2.5, 45.0]
RATES = [None, NAN, INFINITY, 0.5, 0.5, 0.25, 1.5]
MODELS = ["baseline", "tuned", "Zed", 'a,"b"', " x" * 20]
STEPS = [-200, 0, 100, 200, 300, 400]


class EdgeCaseGenerator(random.Random):
    def moment(self):
        return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
            seconds=self.choice([0, 3600, self.uniform(0, 20_000)])
        )

    def text(self):
        return "".join(self.choices(TEXT_PARTS, k=self.choice([0, 1, 6, 12, 25])))

    def text_or_null(self):
        return self.choice([None, *[self.text()] * 6])

    def content(self, filename):
        if not filename.endswith(".json"):
            return self.choice(AUDIO_FILES)
        text = self.text
        payloads = [
            {"text": text()},
            {"transcription": text(), "text": "b"},
            [text(), text()],
            [{"text": text()}, 3],
            [],
        ]
        return self.choice(
            [
                *(json.dumps(payload).encode() for payload in payloads * 2),
                b"",
                b"\xff",
                b'{"text": "a',
            ]
        )

    def url(self, suffix):
        prefix = self.choice(
            [
                "gs://",
                "gs://",
                " https://storage.example.com/",
                "http://storage.example.com/",
            ]
        )
        full_url = f"{prefix}{self.choice('xy')}/{self.choice(['hq', 'hq_data'])}/hi/{self.choice('0123')}{suffix}"
        return self.choice([full_url] * 8 + [None, " ", "gs://x", "NA"])

    def token_ids(self):
        ids = [row["token_id"] for row in SMALL_VOCAB] + [-100, 5]
        random_sequences = [
            self.choices(ids, k=self.choice([1, 9, 20])) for _ in range(8)
        ]
        repeated_ids = ids[3:5] * 113
        prefixed_ids = ids[11:] + ids
        return self.choice(
            [None, [], repeated_ids, *random_sequences, *[prefixed_ids] * 9]
        )

    def manifest_row(self, index):
        recording_id = self.choice([*IDS, None, "../up", "7"])
        speaker_id = self.choice([None, 1, 1, 2])
        return (
            index * 7 - 90,
            recording_id,
            speaker_id,
            self.url(".wav"),
            self.url(".json"),
            self.choice(DURATIONS),
        )

    def stored_object(self, bucket, path):
        return bucket, path, self.choice([None, *[self.content(path)] * 3])

    def utterance(self, key):
        lang = self.choice(["hi_in"] * 5 + ["HI_IN", None])
        split = self.choice(["test"] * 4 + ["train", None])
        return (
            key,
            lang,
            split,
            self.choice([None, "unknown", "male"]),
            self.text_or_null(),
            self.choice(WAVEFORMS),
        )

    def predictions(self):
        for key in range(200):
            yield key, self.choice(MODELS), self.randrange(
                -8, 35
            ), self.text_or_null(), self.moment()
        yield 200, "unmatched", 99, "a", self.moment()

    def token_outputs(self):
        for run_id in range(4):
            for step in STEPS:
                for index in self.sample(range(85, 95), self.choice([0, 1, 4, 9])):
                    yield run_id, step, index * 7 - 90, self.token_ids(), self.token_ids(), self.moment()

    def log_entry(self, key):
        return (
            key,
            self.randrange(9),
            self.choice(STEPS),
            1.0,
            self.choice(RATES),
            self.moment(),
        )

    def with_repeats(self, rows):
        rows = list(rows)
        return self.sample(rows, len(rows)) + self.choices(rows, k=len(rows) // 4)

    def tables(self) -> dict[str, list]:
        filenames = sorted(
            {self.choice(IDS) + self.choice(SUFFIXES) for _ in range(60)}
        )
        return {
            "manifest": [
                self.manifest_row(index) for index in self.sample(range(90), 90)
            ],
            "cache_files": [
                (filename, self.moment(), self.content(filename))
                for filename in filenames
            ],
            "bucket_objects": [
                self.stored_object(bucket, path) for bucket in "xy" for path in PATHS
            ],
            "eval_utterances": [self.utterance(key) for key in range(-5, 35)],
            "test_predictions": self.with_repeats(self.predictions()),
            "val_predictions": self.with_repeats(self.token_outputs()),
            "trainer_log": self.with_repeats(map(self.log_entry, range(70))),
            "vocab": SMALL_VOCAB,
        }


def write_corpus(folder: Path, tables: dict[str, list]) -> str:
    """Write a Parquet snapshot. Tables missing from `tables` are written with no rows."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)
