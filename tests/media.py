"""Encoders that generate small WAV, PNG and NPZ test files."""

import io
import struct
import wave
import zlib

import numpy as np

ADAM7 = [
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
]


def wav_bytes(frames, rate=100, width=2):
    """Encode signed integer samples of shape (frames,) or (frames, channels) as a PCM WAV file."""
    frames = np.asarray(frames, dtype=np.int64)
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams(
            (frames.shape[1] if frames.ndim > 1 else 1, width, rate, 0, "NONE", "")
        )
        samples = (frames.ravel() + (128 if width == 1 else 0)).tolist()
        writer.writeframes(
            b"".join(
                sample.to_bytes(width, "little", signed=width > 1) for sample in samples
            )
        )
    return buffer.getvalue()


def npz_bytes(arrays):
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    return buffer.getvalue()


def _filter_scanline(line, prev_line, bytes_per_pixel, filter_type):
    result = [filter_type]
    for i, value in enumerate(line):
        left, upper_left = (
            (line[i - bytes_per_pixel], prev_line[i - bytes_per_pixel])
            if i >= bytes_per_pixel
            else (0, 0)
        )
        up = prev_line[i]
        paeth = min(
            (left, up, upper_left),
            key=lambda candidate, estimate=left + up - upper_left: abs(
                estimate - candidate
            ),
        )
        result.append(
            (value - (0, left, up, (left + up) // 2, paeth, 0)[filter_type]) % 256
        )
    return bytes(result)


def png_bytes(
    pixels, colour_type=2, filters=(0,), depth=8, palette=None, interlaced=False
):
    """Encode pixels of shape (height, width, channels) as a PNG file, cycling through ``filters`` per scanline."""
    height, width, channels = pixels.shape
    data = b""
    for top, left, row_step, column_step in ADAM7 if interlaced else [(0, 0, 1, 1)]:
        prev_line = None
        for row_index, row in enumerate(
            pixels[top::row_step, left::column_step] if left < width else []
        ):
            bits = "".join(
                format(value, f"0{depth}b") for value in row.ravel().tolist()
            )
            line = [
                int(bits[start : start + 8].ljust(8, "0"), 2)
                for start in range(0, len(bits), 8)
            ]
            bytes_per_pixel = max(1, channels * depth // 8)
            data += _filter_scanline(
                line,
                prev_line or [0] * len(line),
                bytes_per_pixel,
                filters[row_index % len(filters)],
            )
            prev_line = line
    chunks = [
        (
            b"IHDR",
            struct.pack(">2I5B", width, height, depth, colour_type, 0, 0, interlaced),
        )
    ]
    if palette is not None:
        chunks.append((b"PLTE", palette.astype(np.uint8).tobytes()))
    compressed = zlib.compress(data)
    chunks += [(b"IDAT", compressed[:5]), (b"IDAT", compressed[5:]), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
        for chunk_type, body in chunks
    )


def write_files(root, files):
    """Write a ``{relative path: content}`` mapping of files under ``root`` and return ``root`` as a string."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)
