"""The model: a linear classifier that scores every character in every frame, with Viterbi decoding and alignment.

A character is decoded only if it lasts at least two frames, and the space doubles as silence. The model's size depends
only on the alphabet, never on the amount of audio.
"""

from __future__ import annotations

import io
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from speechprep.errors import InputError
from speechprep.functions.labels import LOSS_MASK
from speechprep.functions.signal import N_MELS
from speechprep.runtime.folder import Folder

SILENCE = " "
MAX_LEVEL = 255
N_INPUTS = N_MELS + 1

# Subtracted from a frame's best score to get its fallback score, used when it does not match the transcript.
UNRECOGNISED_PENALTY = 3.0

# Penalty for aligning a transcript character to a single frame.
HURRY_PENALTY = 30.0

# Number of frames per chunk in decoding and alignment.
STRETCH_FRAMES = 512

# Approximate limit on the total characters of utterances that are aligned together.
CHARACTERS_AT_ONCE = 2048

# Alignments of up to this many cells (characters x frames) cache all backpointers, at four bytes per cell.
MAX_KEPT_CHOICES = 2**23

# Phases of a character during backtracking, in addition to continuing as recognised (0) or unrecognised (1).
BEGINNING, ENDING = 2, 3


def quantize_features(features: np.ndarray) -> bytes:
    """Quantize log-mel frames to one byte per value, relative to their peak, and append a constant bias input.

    Integer sums are exact, so training does not depend on the order in which Spark adds them.
    """
    shifted = features - features.max()
    levels = np.full((len(features), features.shape[1] + 1), MAX_LEVEL, np.uint8)
    relative = 10 ** (shifted if np.isfinite(shifted.min()) else np.nan_to_num(shifted))
    levels[:, :-1] = np.rint(relative * np.float64(MAX_LEVEL))
    return levels.tobytes()


def levels_to_frames(levels: bytes) -> np.ndarray:
    return np.frombuffer(levels, np.uint8).reshape(-1, N_INPUTS)


def levels_to_inputs(levels: bytes) -> np.ndarray:
    return levels_to_frames(levels) / np.float32(MAX_LEVEL)


def save_arrays(folder: Folder, name: str, **arrays: np.ndarray) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    folder.create().publish(f"{name}.npz", buffer.getvalue())


def load_arrays(folder: Folder, name: str) -> dict[str, np.ndarray]:
    if folder.size(f"{name}.npz") is None:
        raise InputError(f"there is no {name}.npz in {folder.root}")
    return dict(np.load(io.BytesIO(folder.read(f"{name}.npz"))))


@dataclass(frozen=True, eq=False)
class Recognizer:
    """`weights` and `log_priors` have one column per character of `alphabet`, which starts with silence."""

    alphabet: str
    weights: np.ndarray
    log_priors: np.ndarray

    def save(self, folder: Folder) -> None:
        code_points = np.array([ord(char) for char in self.alphabet])
        save_arrays(
            folder,
            "model",
            code_points=code_points,
            weights=self.weights,
            log_priors=self.log_priors,
        )

    @classmethod
    def load(cls, folder: Folder) -> Recognizer:
        arrays = load_arrays(folder, "model")
        return cls(
            "".join(map(chr, arrays["code_points"])),
            arrays["weights"],
            arrays["log_priors"],
        )

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        return folder.size("model.npz") is not None

    def scores(self, levels: bytes, start: int, n_frames: int) -> np.ndarray:
        """Return every character's score for up to `n_frames` frames, beginning at frame `start`."""
        return (
            levels_to_inputs(levels[start * N_INPUTS : (start + n_frames) * N_INPUTS])
            @ self.weights
        )

    def transcribe(self, levels: bytes) -> str:
        return decode_batch([self], [levels])[0][0]

    def align(self, levels: bytes, text: str) -> np.ndarray:
        """Force-align `text` and return each frame's index in `alphabet`, or the loss mask if it has none.

        A character gets either its own scores or, if unrecognised, the fallback scores. Characters that the model
        gets wrong therefore keep all their frames, which are the most informative ones for training.
        """
        return align_batch(self, [(levels, text)])[0]


def align_batch(
    model: Recognizer, batch: Sequence[tuple[bytes, str]]
) -> list[np.ndarray]:
    """Align each (levels, text) pair like `Recognizer.align`, vectorizing over utterances of similar length."""
    targets = {}
    for group in _bucket_by_length(batch):
        targets.update(
            zip(group, _align_together(model, [batch[row] for row in group]))
        )
    return [targets[row] for row in range(len(batch))]


def _get_chunk_length(n_frames: int) -> int:
    return max(STRETCH_FRAMES, math.isqrt(16 * n_frames))


def _bucket_by_length(batch: Sequence[tuple[bytes, str]]) -> Iterator[list[int]]:
    """Yield size-limited groups of rows that share a chunk length and have at least half the frames of the longest."""
    n_frames = [len(levels) // N_INPUTS for levels, _ in batch]
    pending = sorted(range(len(batch)), key=n_frames.__getitem__)
    while pending:
        group = []
        n_positions = 0
        longest = n_frames[pending[-1]]
        for row in reversed(pending):
            n_positions += len(batch[row][1]) + 3
            is_similar = 2 * n_frames[row] >= longest and _get_chunk_length(
                n_frames[row]
            ) == _get_chunk_length(longest)
            if group and (n_positions > CHARACTERS_AT_ONCE or not is_similar):
                break
            group.append(row)
        del pending[-len(group) :]
        yield group


def _align_together(
    model: Recognizer, group: Sequence[tuple[bytes, str]]
) -> list[np.ndarray]:
    """Force-align a group of utterances on one trellis of concatenated texts. Paths never cross between texts.

    Above `MAX_KEPT_CHOICES`, only the state before each chunk of frames is stored, and the chunk is recomputed during
    backtracking. Memory therefore grows as O(characters * sqrt(frames)).
    """
    # ID -1 marks a character outside the alphabet, or any speech that follows the text.
    encoded = [
        [*map(model.alphabet.find, f"{SILENCE}{text}{SILENCE}"), -1]
        for _, text in group
    ]
    char_ids = np.concatenate(encoded)
    bounds = np.cumsum([0, *map(len, encoded)])
    offsets = bounds[:-1]
    n_frames = [len(levels) // N_INPUTS for levels, _ in group]
    chunk_length = _get_chunk_length(max(n_frames))
    rows_by_last_frame = {}
    for row, end in enumerate(n_frames):
        rows_by_last_frame.setdefault(end - 1, []).append(row)
    # Scores of each utterance's last three positions at its last frame.
    final_scores = np.full((len(group), 3), -np.inf)

    def compute_emissions(start: int) -> np.ndarray:
        """Return each position's recognised and fallback emission scores for every frame of a chunk."""
        emissions = np.zeros(
            (min(chunk_length, max(n_frames) - start), 2, len(char_ids)),
            model.weights.dtype,
        )
        for (levels, _), low, high in zip(group, bounds, bounds[1:]):
            scores = model.scores(levels, start, chunk_length)
            fallback = scores.max(axis=1, keepdims=True) - UNRECOGNISED_PENALTY
            emissions[: len(scores), 0, low:high] = np.hstack([scores, fallback]).take(
                char_ids[low:high], axis=1
            )
            emissions[: len(scores), 1, low:high] = fallback
        return emissions

    def run_forward_pass(start: int, state: tuple) -> tuple[tuple, np.ndarray]:
        """Run Viterbi over one chunk and return the new state and the backpointers for each frame and position.

        The four flags record whether the character began in the previous frame (one each for recognised and
        unrecognised), whether it scores higher as unrecognised, and whether it scores higher with a single frame.
        """
        entering, staying, exit_scores = state = tuple(array.copy() for array in state)
        (entering_match, entering_fallback), (staying_match, staying_fallback) = (
            entering,
            staying,
        )
        prev_exit = exit_scores[:-1]
        exiting = exit_scores[1:]
        single_frame = np.empty(len(char_ids))
        chunk_emissions = compute_emissions(start)
        emissions = np.empty_like(staying)
        choices = np.empty((len(chunk_emissions), 4, len(char_ids)), bool)
        frames = zip(chunk_emissions, choices[:, :2], choices[:, 2], choices[:, 3])
        for t, (frame, is_new, is_fallback, is_single_frame) in enumerate(
            frames, start
        ):
            emissions[...] = frame
            np.greater(entering, staying, out=is_new)
            np.maximum(entering, staying, out=staying)
            staying += emissions
            np.add(prev_exit, emissions, out=entering)
            np.greater(staying_fallback, staying_match, out=is_fallback)
            np.maximum(staying_match, staying_fallback, out=exiting)
            np.maximum(entering_match, entering_fallback, out=single_frame)
            single_frame -= HURRY_PENALTY
            np.greater(single_frame, exiting, out=is_single_frame)
            np.maximum(exiting, single_frame, out=exiting)
            for row in rows_by_last_frame.get(t, ()):
                final_scores[row] = exiting[bounds[row + 1] - 3 : bounds[row + 1]]
            prev_exit[offsets] = -np.inf
        return state, choices

    # A path starts at either the leading silence or the first character.
    unreachable = np.full((2, len(char_ids)), -np.inf)
    initial_scores = np.full(len(char_ids) + 1, -np.inf)
    initial_scores[offsets] = initial_scores[offsets + 1] = 0
    states = {0: (unreachable, unreachable, initial_scores)}
    cache = {}
    starts = range(0, max(n_frames), chunk_length)
    for start in starts:
        if len(char_ids) * max(n_frames) > MAX_KEPT_CHOICES:
            cache.clear()
        states[start + chunk_length], cache[start] = run_forward_pass(
            start, states[start]
        )

    indexes = (bounds[1:] - 3 + final_scores.argmax(axis=1)).tolist()
    cursors = {
        row: (indexes[row], ENDING)
        for row in np.flatnonzero(np.isfinite(final_scores.max(axis=1))).tolist()
    }
    targets = [np.full(end, LOSS_MASK) for end in n_frames]
    labels = np.where(char_ids >= 0, char_ids, LOSS_MASK)
    for start in reversed(starts):
        choices = (
            cache.pop(start)
            if start in cache
            else run_forward_pass(start, states[start])[1]
        )
        for row in (row for row in cursors if n_frames[row] > start):
            path, cursors[row] = _backtrack(
                choices[: n_frames[row] - start], *cursors[row]
            )
            targets[row][start : start + chunk_length] = labels[path]
    return targets


def _backtrack(
    choices: np.ndarray, index: int, phase: int
) -> tuple[list[int], tuple[int, int]]:
    """Backtrack through a chunk. Return each frame's position and the (index, phase) that ends the previous chunk."""
    path = [0] * len(choices)
    flags = memoryview(choices.view(np.uint8))
    for t in reversed(range(len(choices))):
        path[t] = index
        if phase == ENDING:
            phase = BEGINNING if flags[t, 3, index] else flags[t, 2, index]
        if phase == BEGINNING:
            index, phase = index - 1, ENDING
        elif flags[t, phase, index]:
            phase = BEGINNING
    return path, (index, phase)


def decode_batch(
    models: Sequence[Recognizer],
    batch: Sequence[bytes],
    should_stop: Callable[[str], bool] = lambda text: False,
) -> list[list[str]]:
    """Return each model's best-path text for each utterance's levels. The models must share an alphabet.

    Each Viterbi step is vectorized over all (utterance, model) pairs, so extra pairs add little cost. A pair finishes
    at its last frame, or once `should_stop` is true for the words that later frames can no longer change.
    """
    alphabet = models[0].alphabet
    pairs = [(levels, model) for levels in batch for model in models]
    n_frames = np.array([len(levels) // N_INPUTS for levels, _ in pairs])
    offsets = np.cumsum(n_frames) - n_frames
    # Backpointers, concatenated across pairs: the best character ending at each frame, and its start frame.
    characters, starts = np.zeros((2, n_frames.sum()), np.int32)

    def get_common_prefix(row: int, ends: set[int]) -> str:
        """Return the text prefix shared by all paths that end just before one of the frames in `ends`."""
        decoded = []
        base = offsets.item(row) - 1
        character_at = memoryview(characters)
        start_at = memoryview(starts)
        while (end := max(ends)) > 1 and len(ends) > 1:
            ends = ends - {end} | {start_at[base + end]}
        while end > 1:
            decoded.append(alphabet[character_at[base + end]])
            end = start_at[base + end]
        return "".join(reversed(decoded)).lstrip(SILENCE)

    # The pairs still being decoded. Every search state array has one slot per active pair.
    rows, texts = np.flatnonzero(n_frames), {}
    priors = np.array([model.log_priors for _, model in pairs], np.float64)[rows]
    entering, staying = np.full((2, *priors.shape), -np.inf)
    onsets = np.zeros(priors.shape, np.int32)
    best = np.zeros((len(rows), 1))
    for t in range(n_frames.max()):
        if t % STRETCH_FRAMES == 0:
            scores, score_offsets = _compute_chunk_scores(
                [pairs[row] for row in rows], t
            )
            slots = np.arange(len(rows))
            next_end = n_frames[rows].min()
        frame = scores.take(score_offsets + t % STRETCH_FRAMES, axis=0).astype(
            np.float64
        )
        np.maximum(onsets, (entering > staying) * np.int32(t - 1), out=onsets)
        np.maximum(entering, staying, out=staying)
        staying += frame
        np.add(best, priors, out=entering)
        entering += frame
        best_ids = staying.argmax(axis=1)
        indexes = offsets[rows] + t
        best, characters[indexes], starts[indexes] = (
            staying[slots, best_ids, None],
            best_ids,
            onsets[slots, best_ids],
        )

        if is_chunk_end := (t + 1) % STRETCH_FRAMES == 0:
            for slot in np.flatnonzero(n_frames[rows] > t + 1):
                stable_prefix = get_common_prefix(
                    rows[slot], {*onsets[slot].tolist(), t, t + 1}
                )
                if should_stop(words := stable_prefix.rpartition(SILENCE)[0]):
                    texts[rows.item(slot)] = words
        if is_chunk_end or t + 1 == next_end:
            active = [
                slot
                for slot, row in enumerate(rows.tolist())
                if n_frames[row] > t + 1 and row not in texts
            ]
            if not active:
                break
            state = rows, score_offsets, priors, entering, staying, onsets, best
            rows, score_offsets, priors, entering, staying, onsets, best = (
                arr.take(active, axis=0) for arr in state
            )
            slots = np.arange(len(rows))
            next_end = n_frames[rows].min()
    for row in set(range(len(pairs))) - texts.keys():
        texts[row] = get_common_prefix(row, {n_frames.item(row)}).rstrip(SILENCE)
    return [
        [texts[row] for row in group]
        for group in itertools.batched(range(len(pairs)), len(models))
    ]


def _compute_chunk_scores(
    pairs: Sequence[tuple[bytes, Recognizer]], start: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated scores of each pair's chunk beginning at frame `start`, and each pair's offset."""
    scores = [model.scores(levels, start, STRETCH_FRAMES) for levels, model in pairs]
    return np.concatenate(scores), np.cumsum([0, *map(len, scores[:-1])])
