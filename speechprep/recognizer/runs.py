"""The output folder of a fine-tuning run, used to monitor progress and to resume after a failure.

Every file is written atomically. An evaluation is logged before its checkpoint is saved, and a checkpoint holds all the
state that later steps depend on. Resuming from the last checkpoint thus gives the same result wherever the run stopped.
"""

from __future__ import annotations

import io
import json
import logging
import re
import zipfile
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from speechprep.errors import InputError
from speechprep.recognizer.adapters import Adapter, OptimizerState
from speechprep.recognizer.model import load_arrays, save_arrays
from speechprep.runtime.folder import Folder

log = logging.getLogger(__name__)

SETTINGS_FILE = "run.json"
LOG_TABLE = "trainer_log"
LOG_SCHEMA = (
    "attempt int, step bigint, resumed_from bigint, samples_seen bigint, loss double, "
    "n_validation bigint, edits bigint, ref_words bigint, wer double, best_step bigint"
)


class BestCheckpoint(NamedTuple):
    """The checkpoint with the fewest edits so far. Ties go to the earliest step."""

    step: int
    edits: int
    adapter: Adapter


class Checkpoint(NamedTuple):
    optimizer: OptimizerState
    best: BestCheckpoint

    def save(self, folder: Folder) -> None:
        """Write `checkpoint-<step>.npz`, which `Adapter.load` can also read."""
        (step, adapter, mean, square), best = self
        state_arrays = {
            "factors": adapter.factors,
            "scale": np.array(adapter.scale),
            "mean": mean,
            "square": square,
        }
        best_arrays = {
            "best": np.array([best.step, best.edits]),
            "best_factors": best.adapter.factors,
        }
        save_arrays(folder, f"checkpoint-{step}", **state_arrays, **best_arrays)

    @classmethod
    def load(cls, folder: Folder, step: int) -> Checkpoint:
        arrays = load_arrays(folder, f"checkpoint-{step}")
        current, best = (
            Adapter(arrays[name], float(arrays["scale"]))
            for name in ("factors", "best_factors")
        )
        return cls(
            OptimizerState(step, current, arrays["mean"], arrays["square"]),
            BestCheckpoint(*arrays["best"].tolist(), best),
        )


@dataclass(frozen=True)
class TrainingRun:
    spark: SparkSession
    folder: Folder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TrainingRun:
        return cls(spark, Folder.at(spark, path))

    def begin(self, settings: Mapping[str, str]) -> None:
        """Write the settings file, which marks the run's input tables as complete."""
        self.folder.below(LOG_TABLE).create()
        self.folder.publish(SETTINGS_FILE, json.dumps(settings, indent=2).encode())

    def has_begun(self, settings: Mapping[str, str]) -> bool:
        """Return whether the folder holds a run. Raise `InputError` if it was started with different `settings`."""
        if self.folder.size(SETTINGS_FILE) is None:
            return False
        saved_settings = json.loads(self.folder.read(SETTINGS_FILE))
        if changed := " and ".join(
            name
            for name, value in settings.items()
            if saved_settings.get(name) != value
        ):
            raise InputError(
                f"the run in {self.folder.path} began with another {changed}; choose a new output folder"
            )
        return True

    def last_checkpoint(self) -> Checkpoint | None:
        """Return the latest checkpoint with valid checksums, since a power loss can truncate even a renamed file."""
        for step in sorted(
            _list_file_numbers(self.folder, r"checkpoint-(\d+)\.npz"), reverse=True
        ):
            try:
                return Checkpoint.load(self.folder, step)
            except (zipfile.BadZipFile, EOFError, KeyError, ValueError) as error:
                log.warning(
                    "the checkpoint of step %d is damaged and is passed over: %r",
                    step,
                    error,
                )
        return None

    def next_attempt(self) -> int:
        return (
            max(
                _list_file_numbers(
                    self.folder.below(LOG_TABLE), r"attempt-(\d+)-.*\.parquet"
                ),
                default=0,
            )
            + 1
        )

    def append_to_log(self, entries: Sequence[dict]) -> None:
        table = pa.Table.from_pylist(
            entries, to_arrow_schema(StructType.fromDDL(LOG_SCHEMA))
        )
        pq.write_table(table, buffer := io.BytesIO())
        name = "attempt-{attempt}-step-{step}.parquet".format_map(entries[-1])
        self.folder.below(LOG_TABLE).publish(name, buffer.getvalue())

    def read_log(self) -> DataFrame:
        """Read the current log entries of all attempts as `LOG_SCHEMA`. `loss` is the mean since the previous entry."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(
            self.folder.below(LOG_TABLE).path
        )


def _list_file_numbers(folder: Folder, pattern: str) -> list[int]:
    return [
        int(match[1])
        for name in folder.names()
        if (match := re.fullmatch(pattern, name))
    ]
