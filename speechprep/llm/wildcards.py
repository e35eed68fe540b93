"""Multi-pattern glob matching with the Shift-And algorithm, using as many machine words of state as needed.

Each pattern has a start bit and one bit per symbol, set while the input so far matches that prefix. A star has no
bit of its own: it adds a self-loop to the preceding bit. The transition for all patterns is therefore
`state = (state << 1) & advances[byte] | state & stays[byte]`, and matching never backtracks.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from speechprep.errors import InputError

GLOB_TOKEN_PATTERN = re.compile(rb"\*\*|\[!?[^]]+]|\\.|.", re.DOTALL)

BYTE_VALUES = np.arange(256)
EMPTY_BYTE_MASK = BYTE_VALUES < 0
NON_SLASH_MASK = BYTE_VALUES != ord("/")
UTF8_CONTINUATION_MASK = BYTE_VALUES >> 6 == 2

# A vectorized step has a fixed overhead that is only worthwhile with at least this many active texts.
MIN_VECTORIZED_TEXTS = 16


def escape(literal: str) -> str:
    """Escape glob metacharacters so the result matches exactly `literal`."""
    return re.sub(r"[\\*?[]", r"\\\g<0>", literal)


@dataclass(frozen=True)
class GlobAutomaton:
    advances: np.ndarray
    stays: np.ndarray
    start_bits: np.ndarray
    end_bits: np.ndarray

    @classmethod
    def compile(cls, globs: Sequence[str]) -> "GlobAutomaton":
        """Compile `globs` into an automaton. A pattern must match the entire text.

        `**` matches any sequence of characters, `*` any sequence without a slash, and `?` one non-slash character.
        `[a-z_]` matches one of the listed ASCII characters and `[!a-z_]` any other. Backslash is the escape character.
        """
        advances = [EMPTY_BYTE_MASK]
        self_loops = [EMPTY_BYTE_MASK]
        start_bits = []
        end_bits = []
        for glob in globs:
            start_bits.append(len(advances))
            for advance_mask, loop_mask in [
                (EMPTY_BYTE_MASK, EMPTY_BYTE_MASK),
                *_parse_glob(glob),
            ]:
                if advance_mask is None:
                    self_loops[-1] = self_loops[-1] | loop_mask
                else:
                    advances.append(advance_mask)
                    self_loops.append(loop_mask)
            end_bits.append(len(advances) - 1)
        return cls(
            _pack_bits(np.array(advances).T),
            _pack_bits(np.array(self_loops).T),
            np.array(start_bits),
            np.array(end_bits),
        )

    @property
    def n_words(self) -> int:
        return self.advances.shape[1]

    def first_matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching pattern for each UTF-8 text, or -1 if none matches.

        Steps are vectorized across texts until only the few longest remain, which are then finished individually.
        """
        lengths = np.fromiter(map(len, texts), np.intp, len(texts))
        content = np.frombuffer(b"".join(texts), np.uint8)
        length_order = np.argsort(lengths)
        starts = (np.cumsum(lengths) - lengths)[length_order]
        lengths = lengths[length_order]

        states = np.tile(self._mask(self.start_bits), (len(texts), 1))
        n_vectorized_steps = lengths[:-MIN_VECTORIZED_TEXTS].max(initial=0)
        for position in range(n_vectorized_steps):
            n_done = np.searchsorted(lengths, position, side="right")
            state = states[n_done:]
            byte = content[starts[n_done:] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = shifted & self.advances[byte] | state & self.stays[byte]
        for row in np.flatnonzero(lengths > n_vectorized_steps):
            states[row] = self._run_alone(
                states[row], texts[length_order[row]][n_vectorized_steps:]
            )

        accepted = states[np.argsort(length_order)] & self._mask(self.end_bits)
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_index]
        lowest_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self.end_bits, lowest_bit), -1)

    def _run_alone(self, state_words: np.ndarray, text: bytes) -> np.ndarray:
        """Run the automaton on a single text, representing its state as one Python integer."""
        masks = {
            byte: (_words_to_int(self.advances[byte]), _words_to_int(self.stays[byte]))
            for byte in set(text)
        }
        state = _words_to_int(state_words)
        for advance_mask, loop_mask in map(masks.get, text):
            state = state << 1 & advance_mask | state & loop_mask
        return np.frombuffer(
            state.to_bytes(state_words.nbytes, "little"), state_words.dtype
        )

    def _mask(self, bits: np.ndarray) -> np.ndarray:
        return _pack_bits(np.isin(np.arange(64 * self.n_words), bits)[None])


def _parse_glob(glob: str) -> Iterator[tuple[np.ndarray | None, np.ndarray]]:
    """Yield the byte masks of each symbol's incoming transition (None for a star) and its self-loop."""
    for symbol in GLOB_TOKEN_PATTERN.findall(glob.encode()):
        if symbol in (b"*", b"**"):
            yield None, NON_SLASH_MASK if symbol == b"*" else ~EMPTY_BYTE_MASK
        elif symbol == b"?":
            yield NON_SLASH_MASK & ~UTF8_CONTINUATION_MASK, UTF8_CONTINUATION_MASK
        elif symbol.startswith(b"[!"):
            yield ~_parse_char_class(
                symbol[2:-1]
            ) & ~UTF8_CONTINUATION_MASK, UTF8_CONTINUATION_MASK
        elif symbol.startswith(b"[") and len(symbol) > 1:
            yield _parse_char_class(symbol[1:-1]), EMPTY_BYTE_MASK
        else:
            yield BYTE_VALUES == symbol[-1], EMPTY_BYTE_MASK


def _parse_char_class(char_class: bytes) -> np.ndarray:
    if not char_class.isascii():
        raise InputError(
            f"brackets in a glob take only ASCII characters, not [{char_class.decode()}]"
        )
    mask = EMPTY_BYTE_MASK.copy()
    for char_range in re.findall(rb".-.|.", char_class, re.DOTALL):
        mask[char_range[0] : char_range[-1] + 1] = True
    return mask


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.ascontiguousarray(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))))
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _words_to_int(words: np.ndarray) -> int:
    return int.from_bytes(words.tobytes(), "little")
