"""RIFF/WAVE parsing, including float and truncated files, which the `wave` module rejects or miscounts."""

import io
import struct
from typing import BinaryIO, NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    floor,
    least,
    lit,
    octet_length,
    shiftleft,
    substring,
    try_divide,
    when,
)

# WAVE format tags and the bit depths supported for each.
PCM, IEEE_FLOAT, EXTENSIBLE = 1, 3, 0xFFFE
SAMPLE_BITS = {PCM: (8, 16, 24, 32), IEEE_FLOAT: (32,)}

# Most files use the canonical header, with only a 16-byte format chunk before the data chunk.
PLAIN_HEADER_BYTES = 44


class WavHeader(NamedTuple):
    encoding: int
    channels: int
    sampling_rate: int
    bits: int
    data_offset: int
    n_samples: int
    is_cut_off: bool


def read_header(source: BinaryIO) -> WavHeader | None:
    """Read the format and length by seeking through the chunks. Return None for invalid or unsupported files."""
    file_size = source.seek(0, io.SEEK_END)
    source.seek(0)
    riff_header = source.read(12)
    if riff_header[:4] != b"RIFF" or riff_header[8:] != b"WAVE":
        return None
    audio_format, position = None, 12
    while position + 8 <= file_size:
        source.seek(position)
        chunk_id, chunk_size = struct.unpack("<4sI", source.read(8))
        position += 8
        if chunk_id == b"fmt ":
            audio_format = _parse_format_chunk(source.read(min(chunk_size, 40)))
        elif chunk_id == b"data":
            if audio_format is None:
                return None
            _, channels, _, bits = audio_format
            n_bytes = min(chunk_size, file_size - position)
            return WavHeader(
                *audio_format,
                position,
                n_bytes // (channels * bits // 8),
                n_bytes < chunk_size,
            )
        position += chunk_size + chunk_size % 2
    return None


def _parse_format_chunk(chunk: bytes) -> tuple[int, int, int, int] | None:
    if len(chunk) < 16:
        return None
    encoding, channels, sampling_rate, bits = struct.unpack_from("<HHi6xH", chunk)
    if encoding == EXTENSIBLE and len(chunk) == 40:
        (encoding,) = struct.unpack_from("<H", chunk, 24)
    is_supported = (
        bits in SAMPLE_BITS.get(encoding, ()) and channels > 0 and sampling_rate > 0
    )
    return (encoding, channels, sampling_rate, bits) if is_supported else None


def parse_header(content: bytes | None) -> WavHeader | None:
    return read_header(io.BytesIO(content or b""))


def plain_format(content: Column) -> Column:
    """Return a struct of `sampling_rate`, `channels` and `n_samples` for a supported canonical header, else null."""

    def read_bytes(offset: int, n_bytes: int) -> Column:
        return substring(content, offset + 1, n_bytes)

    def read_uint(offset: int, n_bytes: int) -> Column:
        big_endian = concat(
            *(read_bytes(offset + i, 1) for i in reversed(range(n_bytes)))
        )
        return conv(F.hex(big_endian), 16, 10).cast("bigint")

    encoding = read_uint(20, 2)
    channels = read_uint(22, 2)
    rate = read_uint(24, 4)
    bits = read_uint(34, 2)
    payload_bytes = octet_length(content) - PLAIN_HEADER_BYTES
    is_canonical = concat(
        read_bytes(0, 4), read_bytes(8, 12), read_bytes(36, 4)
    ) == lit(b"RIFFWAVEfmt \x10\0\0\0data")
    formats = [
        tag << 16 | width for tag, widths in SAMPLE_BITS.items() for width in widths
    ]
    is_supported = (
        (shiftleft(encoding, 16) + bits).isin(formats)
        & (channels > 0)
        & rate.between(1, 2**31 - 1)
    )
    n_samples = floor(
        try_divide(least(read_uint(40, 4), payload_bytes) * 8, channels * bits)
    )
    values = F.struct(rate.try_cast("int"), channels.cast("int"), n_samples)
    metadata = values.cast("struct<sampling_rate int, channels int, n_samples bigint>")
    return when((payload_bytes >= 0) & is_canonical & is_supported, metadata)


def decode_mono_samples(content: bytes, header: WavHeader) -> np.ndarray:
    """Decode samples scaled to [-1, 1] and downmix to mono by averaging the channels."""
    sample_width = header.bits // 8
    raw = np.frombuffer(
        content,
        np.uint8,
        header.n_samples * header.channels * sample_width,
        header.data_offset,
    )
    if header.encoding == IEEE_FLOAT:
        samples = raw.view("<f4").astype(np.float64)
    elif sample_width == 1:
        samples = (raw - 128.0) / 128
    elif sample_width == 3:
        samples = (
            np.pad(raw.reshape(-1, 3), ((0, 0), (1, 0))).view("<i4").ravel() / 2.0**31
        )
    else:
        samples = raw.view(f"<i{sample_width}") / 2.0 ** (header.bits - 1)
    return (
        samples
        if header.channels == 1
        else samples.reshape(-1, header.channels).mean(axis=1)
    )


def read_samples(
    source: BinaryIO, header: WavHeader, start: int, end: int
) -> np.ndarray:
    """Decode the mono samples in [`start`, `end`), reading only that byte range."""
    frame_bytes = header.channels * header.bits // 8
    source.seek(header.data_offset + start * frame_bytes)
    return decode_mono_samples(
        source.read((end - start) * frame_bytes),
        header._replace(data_offset=0, n_samples=end - start),
    )
