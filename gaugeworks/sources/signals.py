"""Decode multichannel signal files into one row per channel."""

import io
import math
import zipfile
from collections.abc import Callable, Sequence
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame

from gaugeworks.sources.files import UnreadableFileError, decode_files

# Signal file groups that contain measurements, and the name prefix of their time axes.
SIGNAL_GROUPS = ("signals_machine", "signals_sensor")
TIME_AXIS_PREFIX = "time_"

_HDF5_SIGNATURE = b"\x89HDF\r\n"

Channels = dict[tuple[str, str], np.ndarray]
Decoder = Callable[[bytes, Sequence[str]], Channels]


def _read_npy_array(member: BinaryIO, size: int, limit: int | None) -> np.ndarray:
    """Read the array in an archive member of ``size`` bytes, stopping after ``limit`` values if it is C-ordered."""
    is_v1 = np.lib.format.read_magic(member) == (1, 0)
    read_header = (
        np.lib.format.read_array_header_1_0
        if is_v1
        else np.lib.format.read_array_header_2_0
    )
    shape, fortran_order, dtype = read_header(member)
    count = math.prod(shape)
    if count * dtype.itemsize > size - member.tell():
        raise ValueError(f"an array of shape {shape} is cut short")
    if limit is not None and limit < count and not fortran_order:
        return np.frombuffer(member.read(limit * dtype.itemsize), dtype, limit)
    return np.frombuffer(member.read(), dtype, count).reshape(
        shape, order="F" if fortran_order else "C"
    )


def _read_npz(
    file: BinaryIO,
    groups: Sequence[str],
    wanted: Callable[[str], bool],
    limit: int | None,
) -> Channels:
    """Read arrays from an NPZ archive whose members are named ``<group>/<channel>.npy``."""
    channels = {}
    with zipfile.ZipFile(file) as archive:
        for entry in archive.infolist():
            group, _, name = entry.filename.partition("/")
            if group in groups and name.endswith(".npy") and wanted(name):
                with archive.open(entry) as member:
                    channels[group, name.removesuffix(".npy")] = _read_npy_array(
                        member, entry.file_size, limit
                    )
    return channels


def _read_hdf5(
    file: BinaryIO,
    groups: Sequence[str],
    wanted: Callable[[str], bool],
    limit: int | None,
) -> Channels:
    """Read the datasets directly under ``groups`` in an HDF5 file. Requires ``h5py``."""
    import h5py

    with h5py.File(file, "r") as h5_file:
        datasets = {
            (g, name): h5_file[g][name]
            for g in groups
            if g in h5_file
            for name in h5_file[g]
            if wanted(name)
        }
        return {
            key: np.asarray(data[:limit] if data.ndim else data)
            for key, data in datasets.items()
        }


def read_signal_file(
    content: bytes | BinaryIO,
    groups: Sequence[str],
    time_axes: bool = True,
    limit: int | None = None,
) -> Channels:
    """Read a file's channels as HDF5 if it has the HDF5 signature, and as NPZ otherwise.

    If ``limit`` is set, each channel is flattened and truncated to that length. Unrequested data is not decompressed
    (or even read, for a file object), so corruption there goes undetected. Checksums of truncated channels are not
    verified either.
    """
    file = io.BytesIO(content) if isinstance(content, bytes) else content
    reader = (
        _read_hdf5 if file.read(len(_HDF5_SIGNATURE)) == _HDF5_SIGNATURE else _read_npz
    )
    channels = reader(
        file,
        groups,
        lambda name: time_axes or not name.startswith(TIME_AXIS_PREFIX),
        limit,
    )
    return (
        channels
        if limit is None
        else {key: values.ravel()[:limit] for key, values in channels.items()}
    )


def decode_numeric_channels(
    decoder: Decoder, content: bytes | BinaryIO, groups: Sequence[str]
) -> Channels:
    """Decode a file's channels, raising :class:`UnreadableFileError` if decoding fails or a channel is not numeric.

    ``MemoryError`` and ``ImportError`` indicate an environment problem, so they propagate and fail the job.
    """
    try:
        channels = decoder(content, groups)
    except (ImportError, MemoryError):
        raise
    except Exception as exc:
        # Archive readers raise many different exception types on corrupt input.
        raise UnreadableFileError(f"{type(exc).__name__}: {exc}") from exc
    if any(values.dtype.kind not in "iuf" for values in channels.values()):
        raise UnreadableFileError("a channel is not numeric")
    return channels


def ingest_signals(
    files: DataFrame,
    decoder: Decoder = read_signal_file,
    groups: Sequence[str] = SIGNAL_GROUPS,
) -> DataFrame:
    """Return one row per file and channel, with ``grp``, ``channel``, ``n_dims`` and flattened ``samples``.

    A file with any decoding failure produces a single ``error`` row. A file with no channels produces a row of nulls.
    """

    def decode(file: dict) -> list[dict]:
        return [
            {
                "grp": group,
                "channel": name,
                "n_dims": values.ndim,
                "samples": values.ravel().astype(np.float64),
            }
            for (group, name), values in decode_numeric_channels(
                decoder, file["content"], groups
            ).items()
        ]

    return decode_files(
        files, decode, "grp string, channel string, n_dims int, samples array<double>"
    )
