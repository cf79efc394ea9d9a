"""Test helpers for comparing results with reference SQL and inspecting query plans."""

import contextlib
import csv
import datetime
import io
import os
import pathlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.sources.tables import SCHEMAS, table_path


@contextlib.contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the standard tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                source = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table):
    sort_keys = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys]).combine_chunks()


def _assert_same_values(name, actual, expected, tolerance):
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert (
            pc.list_value_length(actual).to_pylist()
            == pc.list_value_length(expected).to_pylist()
        ), name
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
    elif pa.types.is_timestamp(actual.type):
        assert (
            actual.cast("int64").to_pylist() == expected.cast("int64").to_pylist()
        ), name
    else:
        assert (
            actual.type == expected.type
        ), f"{name}: {actual.type} against {expected.type}"
        if pa.types.is_floating(actual.type):
            np.testing.assert_allclose(
                actual, expected, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual, expected, err_msg=name)


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows against {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name], tolerance)


def collect_by_key(df, *keys):
    """Collect a DataFrame into a ``{key: row}`` dict, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def add_rows(data_dir, table_name, rows):
    """Append rows as a new Parquet part file to a standard table in a test's own data directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path = table_path(str(data_dir), table_name)
    os.makedirs(path, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        f"{path}/part-{len(os.listdir(path))}.parquet",
    )
    return str(data_dir)


def add_files(data_dir, table_name, files):
    """Append a ``{path: content}`` mapping to a standard table that represents a directory of files."""
    return add_rows(
        data_dir,
        table_name,
        [(path, timestamp_at(0), content) for path, content in files.items()],
    )


def read_stored_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def timestamp_at(seconds):
    """Return the timestamp ``seconds`` after 2025-03-03 00:00 UTC."""
    return datetime.datetime(2025, 3, 3, tzinfo=datetime.UTC) + datetime.timedelta(
        seconds=seconds
    )


def read_csv_parts(output_dir):
    """Return the raw bytes of each part file in an output directory."""
    return [
        path.read_bytes() for path in sorted(pathlib.Path(output_dir).glob("part-*"))
    ]


def read_csv_rows(output_dir):
    """Parse all records in an output directory with Python's ``csv.DictReader``."""
    buffers = (
        io.StringIO(part.decode("utf-8-sig"), newline="")
        for part in read_csv_parts(output_dir)
    )
    return [row for buffer in buffers for row in csv.DictReader(buffer)]


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return np.mean(
        np.sign(scores[labels == 1][:, None] - scores[labels == 0]) / 2 + 0.5
    )


def assert_gradient(loss_fn, gradient_fn, weights):
    """Assert that the gradient matches a central finite difference along a random direction in each weight matrix."""
    weights = {name: values.astype(float) for name, values in weights.items()}
    gradients = gradient_fn(weights)
    rng = np.random.default_rng(0)
    for name, values in weights.items():
        perturbation = 1e-6 * rng.normal(size=values.shape)
        loss_delta = (
            loss_fn(weights | {name: values + perturbation})
            - loss_fn(weights | {name: values - perturbation})
        ) / 2
        np.testing.assert_allclose(
            np.sum(gradients[name] * perturbation),
            loss_delta,
            rtol=1e-5,
            atol=1e-14,
            err_msg=name,
        )
