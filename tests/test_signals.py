"""Test signal file ingestion and provide helpers for checking signal features."""

import io
import math
import sys
import zipfile

import numpy as np
import pytest
from gaugeworks.sources.files import read_folder
from gaugeworks.sources.signals import ingest_signals, read_signal_file
from gaugeworks.sources.tables import read_table
from tests.media import npz_bytes, write_files
from tests.support import collect_by_key, read_stored_rows

SENSOR = "signals_sensor"
MACHINE = "signals_machine"
EDGE_CASE_SIGNALS = [
    ("a", SENSOR, "quarter", [1, 0, -1, 0] * 2),
    ("a", SENSOR, "quarter", [1, 0, -1, 0] * 2),
    ("a", SENSOR, "Quarter", [1, -1] * 4),
    ("a", SENSOR, "x.`y", [0.1] * 9),
    ("a", SENSOR, "time_axis", [1, 2]),
    ("a", MACHINE, "timed", [1, None, math.nan, -math.inf, 2]),
    ("a", "other", "depth", [1, 2]),
    ("b", MACHINE, "z_z", [1]),
    ("b", SENSOR, "z z", [2]),
    ("b", SENSOR, "z-z", [3]),
    ("b", SENSOR, "z/z", [math.nan]),
    ("b", SENSOR, "impulse", [5] + [0] * 15),
    ("c", SENSOR, "quarter", None),
    ("c", SENSOR, "impulse", []),
    ("d", SENSOR, "late", [math.nan] * 10_000 + [1, 2, 4, 8, 1, 2, 4, 9]),
]


def collect_channel_features(df):
    return {
        key: list(row[3:])
        for key, row in collect_by_key(df, "filename", "grp", "channel").items()
    }


def values(df):
    return {
        key: row.feature_value
        for key, row in collect_by_key(df, "filename", "feature").items()
    }


def assert_close(actual, expected):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), rtol=1e-9, atol=1e-9
    )


def load_channels_with_numpy(data_dir):
    """Load the signal files with NumPy and return their channel rows and the set of readable filenames."""
    rows, readable_filenames = [], set()
    for file in read_stored_rows(data_dir, "signal_files"):
        if zipfile.is_zipfile(io.BytesIO(file["content"])):
            readable_filenames.add(file["filename"])
            for name, array in np.load(io.BytesIO(file["content"])).items():
                group, channel = name.split("/", 1)
                rows.append(
                    file
                    | {
                        "grp": group,
                        "channel": channel,
                        "samples": array.ravel().tolist(),
                    }
                )
    return rows, readable_filenames


def test_ingest_flattens_arrays_and_rejects_corrupt_files_entirely(spark, tmp_path):
    matrix = np.asfortranarray(np.arange(6, dtype=">i2").reshape(2, 3))
    valid_npz = npz_bytes(
        {
            f"{SENSOR}/a/b": matrix,
            f"{MACHINE}/none": np.zeros(0),
            "other/text": np.array(["x"]),
        }
    )
    truncated_buffer = io.BytesIO()
    with zipfile.ZipFile(truncated_buffer, "w") as archive:
        archive.writestr(
            f"{SENSOR}/a.npy",
            zipfile.ZipFile(io.BytesIO(valid_npz)).read(f"{SENSOR}/a/b.npy")[:-1],
        )
    # Synthetic files; all but the first two are deliberately corrupt.
    files = {
        "good": valid_npz,
        "foreign": npz_bytes({"other/a": matrix}),
        "cut": valid_npz[:-30],
        "short": truncated_buffer.getvalue(),
        "text": npz_bytes({f"{SENSOR}/a": matrix, f"{SENSOR}/b": np.array(["x"])}),
        "objects": npz_bytes({f"{SENSOR}/a": np.array([{}])}),
    }
    rows = (
        ingest_signals(read_folder(spark, write_files(tmp_path, files)))
        .drop("modified_at")
        .collect()
    )
    assert sorted(row.filepath for row in rows if row.error) == [
        "cut",
        "objects",
        "short",
        "text",
    ]
    assert sorted(tuple(row)[:-1] for row in rows if not row.error) == [
        ("foreign", None, None, None, None),
        ("good", MACHINE, "none", 1, []),
        ("good", SENSOR, "a/b", 2, [0, 1, 2, 3, 4, 5]),
    ]


def test_reads_hdf5_files_when_h5py_is_installed():
    h5py = pytest.importorskip("h5py")
    buffer = io.BytesIO()
    with h5py.File(buffer, "w") as file:
        file[f"{SENSOR}/force"] = [1.0, 2.0]
    np.testing.assert_equal(
        read_signal_file(buffer.getvalue(), (MACHINE, SENSOR)),
        {(SENSOR, "force"): [1, 2]},
    )


def test_missing_dependency_fails_job_instead_of_marking_file_corrupt(spark, tmp_path):
    def read_without_h5py(content, groups):
        with pytest.MonkeyPatch.context() as patch:
            patch.setitem(sys.modules, "h5py", None)
            return read_signal_file(content, groups)

    with pytest.raises(Exception, match="ModuleNotFoundError"):
        ingest_signals(
            read_folder(spark, write_files(tmp_path, {"a.h5": b"\x89HDF\r\n"})),
            read_without_h5py,
        ).collect()
