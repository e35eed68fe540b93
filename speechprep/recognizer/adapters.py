"""Low-rank adapters (LoRA; Hu et al., 2021) for a frozen recognizer, with their loss function and optimizer."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from speechprep.errors import InputError
from speechprep.functions.draws import SEED
from speechprep.operators.batching import BATCH_SIZE, BATCHES_PER_STEP
from speechprep.operators.checkpoints import (
    EVAL_EVERY,
    LAST_STEP,
    LOG_EVERY,
    SAVE_EVERY,
)
from speechprep.recognizer.model import (
    N_INPUTS,
    Recognizer,
    levels_to_inputs,
    load_arrays,
    save_arrays,
)
from speechprep.runtime.folder import Folder

# Adam's decay rates (beta1, beta2) for the first and second moments of the gradient.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999

# Clamp logits to this minimum to avoid subnormal probabilities, which make CPU arithmetic much slower.
NEGLIGIBLE_SCORE = -40


@dataclass(frozen=True)
class TuningConfig:
    """Fine-tuning hyperparameters.

    Each step processes `batches_per_step` batches of `batch_size` samples, regardless of corpus size.

    `lanes` is the number of data-parallel workers. A single worker accumulates gradients into one update per step.
    Multiple workers split the batches and update their own adapter replicas, which are averaged every `eval_every`
    steps (local SGD; Stich, 2019).
    """

    rank: int = 8
    alpha: float = 32
    dropout: float = 0.1
    learning_rate: float = 1e-3
    batch_size: int = BATCH_SIZE
    batches_per_step: int = BATCHES_PER_STEP
    lanes: int = BATCHES_PER_STEP
    warmup_steps: int = 100
    max_steps: int = LAST_STEP
    log_every: int = LOG_EVERY
    eval_every: int = EVAL_EVERY
    save_every: int = SAVE_EVERY
    seed: int = SEED

    def __post_init__(self):
        intervals = (self.log_every, self.eval_every, self.save_every)
        if (
            min(
                *intervals,
                self.rank,
                self.batch_size,
                self.batches_per_step,
                self.lanes,
                self.max_steps,
            )
            <= 0
        ):
            raise InputError(
                "the rank and the numbers of samples, batches, lanes and steps must be positive"
            )
        if any(longer % shorter for shorter, longer in itertools.pairwise(intervals)):
            raise InputError(
                "each of log_every, eval_every and save_every must divide the next"
            )

    @property
    def samples_per_step(self) -> int:
        return self.batch_size * self.batches_per_step

    def steps_per_pass(self, n_samples: int) -> int:
        return -(-n_samples // self.samples_per_step)

    def samples_seen(self, step: int, n_samples: int) -> int:
        """Count samples processed through `step`, including repeats. Only an epoch's last step can be partial."""
        n_epochs, n_steps = divmod(step, self.steps_per_pass(n_samples))
        return n_epochs * n_samples + n_steps * self.samples_per_step

    def rate_at(self, step: int) -> float:
        """Return the learning rate at `step`, using linear warmup from zero and then linear decay toward zero."""
        if step <= self.warmup_steps:
            return self.learning_rate * (step - 1) / self.warmup_steps
        return (
            self.learning_rate
            * (self.max_steps - step + 1)
            / (self.max_steps - self.warmup_steps)
        )


# A low learning rate and exactly one update per step, suitable for a large pretrained model.
GRADIENT_ACCUMULATION_CONFIG = TuningConfig(learning_rate=5e-6, lanes=1)


@dataclass(frozen=True, eq=False)
class Adapter:
    """Two low-rank matrices, stacked in `factors`, whose product times `scale` is added to the frozen weights."""

    factors: np.ndarray
    scale: float

    def applied_to(self, model: Recognizer) -> Recognizer:
        down_proj, up_proj = np.split(self.factors, [N_INPUTS])
        if len(up_proj) != len(model.alphabet):
            raise InputError("the adapter was made for another recogniser")
        return replace(
            model, weights=model.weights + self.scale * down_proj @ up_proj.T
        )

    def save(self, folder: Folder, name: str = "adapter") -> None:
        save_arrays(folder, name, factors=self.factors, scale=np.array(self.scale))

    @classmethod
    def load(cls, folder: Folder, name: str = "adapter") -> Adapter:
        arrays = load_arrays(folder, name)
        return cls(arrays["factors"], float(arrays["scale"]))


class OptimizerState(NamedTuple):
    """State needed to resume after `step`: the adapter and Adam's first (`mean`) and second (`square`) moments."""

    step: int
    adapter: Adapter
    mean: np.ndarray
    square: np.ndarray

    @classmethod
    def fresh(cls, model: Recognizer, config: TuningConfig) -> OptimizerState:
        """Create the initial state with a zero up-projection, so training starts from the frozen model."""
        factors, first_moment, second_moment = np.zeros(
            (3, N_INPUTS + len(model.alphabet), config.rank), np.float32
        )
        factors[:N_INPUTS] = _make_rng(config.seed).normal(
            0, N_INPUTS**-0.5, (N_INPUTS, config.rank)
        )
        return cls(
            0, Adapter(factors, config.alpha / config.rank), first_moment, second_moment
        )

    def arrays(self) -> np.ndarray:
        return np.stack([self.adapter.factors, self.mean, self.square])

    def moved_to(self, step: int, arrays: Sequence[np.ndarray]) -> OptimizerState:
        factors, first_moment, second_moment = np.asarray(arrays, np.float32).reshape(
            3, *self.mean.shape
        )
        return OptimizerState(
            step, replace(self.adapter, factors=factors), first_moment, second_moment
        )

    def updated(
        self, step: int, gradient: np.ndarray, learning_rate: float
    ) -> OptimizerState:
        first_moment = MEAN_DECAY * self.mean + (1 - MEAN_DECAY) * gradient
        second_moment = SQUARE_DECAY * self.square + (1 - SQUARE_DECAY) * gradient**2
        direction = (
            first_moment
            / (1 - MEAN_DECAY**step)
            / (np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-8)
        )
        return self.moved_to(
            step,
            [
                self.adapter.factors - learning_rate * direction,
                first_moment,
                second_moment,
            ],
        )


def compute_batch_loss(
    model: Recognizer, adapter: Adapter, batch: Sequence[dict], config: TuningConfig
) -> tuple[float, np.ndarray]:
    """Return the summed loss of a batch and its gradient with respect to the adapter factors.

    Each sample has `step`, `row_no`, `frames` and `targets`. Its loss is the mean cross-entropy over its frames, or
    zero if it has none. Dropout applies only to the adapter's inputs and is seeded per step and sample, so results
    do not depend on how samples are batched.
    """
    inputs = levels_to_inputs(b"".join(sample["frames"] for sample in batch))
    targets = np.frombuffer(b"".join(sample["targets"] for sample in batch), np.int32)
    lengths = [len(sample["frames"]) // N_INPUTS for sample in batch]
    dropout_noise = [
        _make_rng(config.seed, sample["step"], sample["row_no"]).random(
            (length, N_INPUTS), np.float32
        )
        for sample, length in zip(batch, lengths)
    ]
    adapter_inputs = (
        inputs
        * (np.concatenate(dropout_noise) >= config.dropout)
        * np.float32(adapter.scale / (1 - config.dropout))
    )
    frame_weights = 1 / np.repeat(np.float32(lengths), lengths)

    down_proj, up_proj = np.split(adapter.factors, [N_INPUTS])
    hidden = adapter_inputs @ down_proj
    target_indices = (np.arange(len(targets)), targets)
    logits = inputs @ model.weights + hidden @ up_proj.T + model.log_priors
    logits -= logits.max(axis=1, keepdims=True)
    grad_logits = np.exp(np.maximum(logits, NEGLIGIBLE_SCORE))
    sum_exp = grad_logits.sum(axis=1)
    grad_logits *= (frame_weights / sum_exp)[:, None]
    grad_logits[target_indices] -= frame_weights
    loss = np.sum(
        frame_weights * (np.log(sum_exp) - logits[target_indices]), dtype=np.float64
    )
    return loss, np.vstack(
        [adapter_inputs.T @ (grad_logits @ up_proj), grad_logits.T @ hidden],
        dtype=np.float64,
    )


def _make_rng(*seed_parts: int) -> np.random.Generator:
    return np.random.default_rng([part % 2**64 for part in seed_parts])
