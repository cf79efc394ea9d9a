"""Test CSV scanning, output overwrite protection, merge tables and the shared directory."""

import csv
import io
import random
from types import SimpleNamespace

import pytest

from gaugeworks.operators.batches import create_small_dataframe
from gaugeworks.sources import storage
from gaugeworks.sources.csv import repair_header, scan_csv, write_csv
from gaugeworks.sources.exports import parse_csv_files
from gaugeworks.sources.files import read_folder
from gaugeworks.sources.merge_table import MergeTable, latest_per_key
from gaugeworks.workspace import (
    CHECKPOINT_DIR_CONF,
    new_scratch_path,
    get_shared_folder,
)
from tests.media import write_files
from tests.support import get_physical_plan, session_settings


def test_header_repair():
    assert repair_header(["a", "", "a", None, "a", " "]) == [
        "a",
        "Unnamed: 1",
        "a.1",
        "Unnamed: 3",
        "a.2",
        " ",
    ]


def test_scan_infers_types_ignoring_missing_values(spark, tmp_path):
    write_files(tmp_path, {"t.csv": b'n,x,x,\n1,1.5,80d,\nNA,2,"two\nlines",#N/A\n'})
    df = (
        scan_csv(spark, f"{tmp_path}/t.csv", order="row_id")
        .orderBy("row_id")
        .drop("row_id")
    )
    assert df.dtypes[:3] == [("n", "bigint"), ("x", "double"), ("x.1", "string")]
    assert df.collect() == [(1, 1.5, "80d", None), (None, 2, "two\nlines", None)]


def test_scan_numbers_records_in_file_order_across_files_and_splits(spark, tmp_path):
    files = {"a.csv": range(1, 20), "b.csv": range(20, 500)}
    folder = write_files(
        tmp_path,
        {
            name: "\n".join(["n", *map(str, rows)]).encode()
            for name, rows in files.items()
        },
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered_rows = scan_csv(
            spark, folder, {"n": "bigint"}, order="row_id"
        ).collect()
    assert sorted(numbered_rows) == [(n, n) for n in range(1, 500)]


def test_scan_materializes_data_once_and_supports_column_pruning(spark, tmp_path):
    def get_bytes_written():
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesWritten")

    text = "n,noise\n" + "".join(
        f"{n},{random.Random(n).randbytes(500).hex()}\n" for n in range(2000)
    )
    folder = write_files(tmp_path, {"log.csv": text.encode()})
    bytes_before = get_bytes_written()
    df = scan_csv(spark, folder, {"n": "bigint"}).select("n")
    assert get_bytes_written() - bytes_before < 1.1 * len(text)
    assert (
        "ReadSchema: struct<cell_0:string>" in get_physical_plan(df)
        and df.count() == 2000
    )


def test_scan_maps_columns_using_per_file_headers(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": b"sip,dip\n1,2\n", "b.csv": b"\ndip,note,sip\r\n4,x,3\r\n6\r\n"},
    )
    df = scan_csv(spark, folder, {}, order="row_id")
    assert df.columns == ["row_id", "sip", "dip", "note"]
    assert sorted(df.collect()) == [
        (1, "1", "2", None),
        (2, "3", "4", "x"),
        (3, None, "6", None),
    ]


@pytest.mark.parametrize(
    ("text", "problem"),
    [(b"a,b\n1,2,\n", "bad.csv has a record of 3"), (b'a\n"1\n2', "left open")],
)
def test_scan_raises_on_malformed_csv(spark, tmp_path, text, problem):
    # The files are synthetic and deliberately corrupt.
    with pytest.raises(ValueError, match=problem):
        scan_csv(spark, write_files(tmp_path, {"bad.csv": text}))


def test_csv_readers_match_stdlib_on_quoting_edge_cases_and_scan_splits_single_file(
    spark, tmp_path
):
    rng = random.Random(0)
    cells = [
        "é",
        "",
        '""',
        '"a,b"',
        '"a\nb\r\n\nc"',
        '"""\n"",x"',
        '5" pipe',
        '"a"b""c',
        '"\n,"',
        ' "x',
    ]
    text = "a,b,c\n" + "".join(
        f"{n},{','.join(rng.choices(cells, k=2))}\r\n" for n in range(400)
    )
    expected = [
        [cell or None for cell in record]
        for record in csv.reader(io.StringIO(text, newline=""))
    ][1:]
    folder = write_files(tmp_path, {"log.csv": text.encode()})
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        scanned_rows = (
            scan_csv(spark, f"{folder}/log.csv", {})
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert (
        sorted((list(row[:3]) for row in scanned_rows), key=lambda row: int(row[0]))
        == expected
    )
    assert len({row.task for row in scanned_rows}) > 4
    parsed_df = (
        parse_csv_files(read_folder(spark, folder), [])
        .filter("record_no > 0")
        .orderBy("record_no")
    )
    assert [row.cells for row in parsed_df.collect()] == expected


def test_read_folder_includes_empty_and_underscore_prefixed_files(spark, tmp_path):
    files = {
        "a.png": b"a",
        "_b.png": b"b",
        "e.png": b"",
        "x/_y z/é 1%.png": b"c",
        "x/_k=1.png": b"d",
        "x/y/_.png": b"",
    }
    ignored_files = {".hidden.png": b"", "x/.git/_a.png": b"h", "_other.txt": b"o"}
    folder = write_files(tmp_path / "odd [name]", files | ignored_files)
    rows = read_folder(spark, folder, "*.png").collect()
    assert sorted((row.filepath, bytes(row.content)) for row in rows) == sorted(
        files.items()
    )
    assert (
        max(row.modified_at for row in rows) - min(row.modified_at for row in rows)
    ).total_seconds() < 60


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"notes.txt": b"keep me"})
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_bytes() == b"keep me"


def test_overwrite_backs_up_previous_output_and_failed_write_preserves_it(
    spark, tmp_path
):
    output_dir = tmp_path / "odd [name] 100%"
    output_dir.mkdir()
    original_df = storage.write_table(spark.range(3), str(output_dir))
    original_files = {file.name: file.read_bytes() for file in output_dir.iterdir()}
    with pytest.raises(Exception, match="lost input"):
        storage.write_table(
            spark.range(1).selectExpr("bigint(raise_error('lost input')) AS id"),
            str(output_dir),
        )
    doubled_df = storage.write_table(
        original_df.selectExpr("2 * id AS id"), str(output_dir)
    )
    assert sorted(doubled_df.collect()) == [(0,), (2,), (4,)]
    [backup_dir] = (tmp_path / storage.PREVIOUS_OUTPUTS_DIR).glob("*[0-9]")
    assert {
        file.name: file.read_bytes() for file in backup_dir.iterdir()
    } == original_files


def test_merge_table_upserts_compacts_and_skips_replayed_batches(spark, tmp_path):
    table = MergeTable(
        spark,
        str(tmp_path / "odd [name] 100%"),
        latest_per_key(["key"]),
        compact_after=2,
    )
    batches = {
        "a/1": [(1, "old"), (2, "kept")],
        "snapshot": [(1, "new")],
        "*": [],
        "1": [(3, "late"), (1, "newest")],
    }
    for expected in (True, False):
        for batch_id, rows in batches.items():
            assert (
                table.merge(
                    batch_id,
                    create_small_dataframe(spark, rows, "key int, value string"),
                )
                == expected
            )
        assert sorted(table.read().collect()) == [
            (1, "newest"),
            (2, "kept"),
            (3, "late"),
        ]
    assert len({path.rsplit("/", 2)[1] for path in table.read().inputFiles()}) == 1


def test_merge_after_100_batches_avoids_file_listing_and_writes_only_new_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(storage, "count_matches")
    table = MergeTable(spark, str(tmp_path), latest_per_key(["id"]))
    written_paths = []
    for batch_id in range(101):
        existing_paths = set(tmp_path.glob("0*"))
        table.merge(str(batch_id), spark.range(batch_id, batch_id + 1, numPartitions=1))
        written_paths.append(set(tmp_path.glob("0*")) - existing_paths)
    assert [
        spark.read.parquet(*map(str, written_paths[batch_id])).count()
        for batch_id in (10, 100)
    ] == [1, 1]
    assert spark.read.parquet(f"{tmp_path}/0*").count() < 2 * 101
    assert len({path.rsplit("/", 2)[1] for path in table.read().inputFiles()}) == 6 + 5
    assert sorted(row.id for row in table.read().collect()) == list(range(101))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_CONF) in new_scratch_path(spark, "anything")


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(cluster_session)
