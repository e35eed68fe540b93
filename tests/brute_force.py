"""Naive reference implementations of the library's algorithms, written directly from their definitions."""

import csv
import io
import math
import re
import struct

import numpy as np


def words(text):
    return [word for word in re.split("[ \t\r\n]", text or "") if word]


def edit_table(reference, hypothesis):
    """Build the edit distance table. Each cell is (edit count, negated match count), so ties favor more matches."""
    table = [
        [(i + j, 0) for j in range(len(hypothesis) + 1)]
        for i in range(len(reference) + 1)
    ]
    for i, ref_word in enumerate(reference):
        for j, hyp_word in enumerate(hypothesis):
            is_match = ref_word == hyp_word
            gap_costs = [
                (n_edits + 1, neg_matches)
                for n_edits, neg_matches in (table[i][j + 1], table[i + 1][j])
            ]
            table[i + 1][j + 1] = min(
                (table[i][j][0] + (not is_match), table[i][j][1] - is_match), *gap_costs
            )
    return table


def edits(reference, hypothesis):
    return edit_table(reference, hypothesis)[-1][-1][0]


def substitutions(reference, hypothesis):
    table = edit_table(reference, hypothesis)
    i = len(reference)
    j = len(hypothesis)
    pairs = []
    while i and j:
        is_mismatch = reference[i - 1] != hypothesis[j - 1]
        if table[i][j][0] == table[i - 1][j - 1][0] + is_mismatch:
            i, j = i - 1, j - 1
            pairs += [(reference[i], hypothesis[j])] * is_mismatch
        elif table[i][j][0] == table[i - 1][j][0] + 1:
            i -= 1
        else:
            j -= 1
    return pairs


def pieces(chunk, ranks):
    tokens = list(chunk)
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in ranks
    ]:
        _, i = min(merges)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def make_encoder(vocab):
    ranks = {row["token"]: row["token_id"] for row in vocab if not row["is_special"]}
    special = {row["token"]: row["token_id"] for row in vocab if row["is_special"]}

    def encode(text):
        ids = [
            ranks.get(token, special["<unk>"])
            for chunk in re.split("(?= )", text)
            for token in pieces(chunk, ranks)
        ]
        return [
            special["<bos>"],
            special["<hi>"],
            special["<transcribe>"],
            *ids,
            special["<eos>"],
        ]

    return encode


def parse_csv_records(content):
    lines = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [record for record in csv.reader(lines) if record]


def decode_wav(content):
    """Return (sample rate, channels, mono samples), or None if invalid. Assumes at most one fmt and one data chunk."""
    fmt_offset = content.find(b"fmt ")
    data_offset = content.find(b"data")
    if (
        not content.startswith(b"RIFF")
        or not 0 < fmt_offset < data_offset <= len(content) - 8
    ):
        return None
    encoding, channels, rate, _, _, bits = struct.unpack_from(
        "<HHIIHH", content, fmt_offset + 8
    )
    data = content[data_offset + 8 :][
        : int.from_bytes(content[data_offset + 4 : data_offset + 8], "little")
    ]
    sample_width = bits // 8

    def decode_sample(raw):
        if encoding == 3:
            return struct.unpack("<f", raw)[0]
        return (
            raw[0] - 128 if bits == 8 else int.from_bytes(raw, "little", signed=True)
        ) / 2 ** (bits - 1)

    n_samples = len(data) // (sample_width * channels) * channels
    samples = [
        decode_sample(data[i * sample_width : (i + 1) * sample_width])
        for i in range(n_samples)
    ]
    return rate, channels, np.reshape(samples, (-1, channels)).mean(axis=1)


def ideal_resampling(samples, rate, positions):
    """Evaluate the signal at the given 16 kHz sample positions using sinc interpolation."""
    return np.array(
        [
            np.sinc(pos * rate / 16_000 - np.arange(len(samples))) @ samples
            for pos in positions
        ]
    )


def change_speed(samples, factor):
    positions = (round(i * factor) for i in range(2 * len(samples) + 2))
    return [samples[pos] for pos in positions if pos < len(samples)]


def _mel_to_hertz(mel):
    return mel * 200 / 3 if mel < 15 else 1000 * 6.4 ** ((mel - 15) / 27)


def log_mel(samples):
    """Compute all 3000 log-mel frames of the padded window and return those that cover the input samples."""
    window = np.zeros(480_000)
    window[: len(samples)] = samples[:480_000]
    padded = np.pad(window, 200, mode="reflect")
    hann = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(400) / 400)
    power = (
        np.abs(
            np.fft.rfft([padded[160 * t : 160 * t + 400] * hann for t in range(3000)])
        )
        ** 2
    )
    edges = [
        _mel_to_hertz(mel) for mel in np.linspace(0, 15 + 27 * math.log(8, 6.4), 82)
    ]
    bins = np.arange(201) * 40
    filters = [
        np.maximum(
            0, np.minimum((bins - low) / (mid - low), (high - bins) / (high - mid))
        )
        * 2
        / (high - low)
        for low, mid, high in zip(edges, edges[1:], edges[2:])
    ]
    log_spec = np.log10(np.maximum(power @ np.transpose(filters), 1e-10))
    return (
        np.maximum(log_spec, log_spec.max() - 8)[: math.ceil(len(samples) / 160)] + 4
    ) / 4


def rms(values):
    return math.sqrt(np.mean(np.asarray(values, np.float64) ** 2))
