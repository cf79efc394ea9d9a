"""Parse CSV files with different headers into a single table.

With quoted line breaks, record boundaries can only be found by scanning from the start of a file. A vectorised byte
scan therefore validates each file first and splits it into chunks at record boundaries. The chunks are then
repartitioned and parsed, which distributes large files and all downstream work across the cluster. No step runs
Python code per record or per cell.
"""

import codecs
import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeworks.operators.batches import map_batches
from gaugeworks.operators.cleaning import is_junk_column
from gaugeworks.sources.csv import MISSING_CELLS, repair_header
from gaugeworks.sources.files import UnreadableFileError, decode_files
from gaugeworks.workspace import get_skew_threshold_rows, get_shuffle_partitions

_RECORDS_PER_CHUNK = 1000
# Batch small chunks up to roughly this size, since scan setup costs more than parsing a few records.
_BATCH_BYTES = 128 << 10
_QUOTED_CELL_PATTERN = r'(?s)^"(?P<inside>(?:[^"]|"")*)"(?P<after>.*)$'


class _RecordIndex(NamedTuple):
    """Index of the cell and record boundaries in a CSV buffer.

    Cell ``i`` lies between the delimiters at byte offsets ``fences[i]`` and ``fences[i + 1]``. ``firsts`` and
    ``widths`` hold each record's first cell index and cell count.
    """

    data: np.ndarray
    fences: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray

    def cells(self, indices: pa.Array) -> pa.Array:
        """Return the unquoted text of the cells at ``indices``."""
        offsets = np.column_stack([self.fences, self.fences + 1]).ravel()
        tokens = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        raw_cells = tokens.take(pc.add(pc.multiply(indices, 2), 1)).cast(pa.string())
        is_quoted = pc.starts_with(raw_cells, '"').fill_null(False)
        if not is_quoted.true_count:
            return raw_cells
        body, suffix = pc.extract_regex(
            raw_cells.filter(is_quoted), _QUOTED_CELL_PATTERN
        ).flatten()
        unquoted = pc.binary_join_element_wise(
            pc.replace_substring(body, '""', '"'), suffix, ""
        )
        return pc.replace_with_mask(raw_cells, is_quoted, unquoted)


def _index_records(content: bytes) -> _RecordIndex:
    """Index the records in ``content``, skipping empty lines.

    An odd-length run of quotes closes an open quoted cell. Otherwise it opens one, but only at the start of a cell.
    """
    data = np.frombuffer(b"\n" + content + b"\n", np.uint8)
    is_delimiter = (data == ord(",")) | (data == ord("\n")) | (data == ord("\r"))
    run_starts, run_ends = (
        (np.flatnonzero(np.diff(data == ord('"'))) + 1).reshape(-1, 2).T
    )
    odd_runs = run_starts[(run_ends - run_starts) % 2 == 1]
    can_open = is_delimiter[odd_runs - 1]
    toggle_counts = np.cumsum(can_open)
    in_quotes = np.append(
        False,
        (toggle_counts - np.maximum.accumulate(toggle_counts * ~can_open)) % 2 == 1,
    )
    if in_quotes[-1]:
        raise UnreadableFileError("a quote is left open")
    delimiter_offsets = np.flatnonzero(is_delimiter)
    delimiter_offsets = delimiter_offsets[
        ~in_quotes[np.searchsorted(odd_runs, delimiter_offsets)]
    ]
    line_breaks = np.flatnonzero(data[delimiter_offsets] != ord(","))
    is_nonempty = np.diff(delimiter_offsets[line_breaks]) > 1
    return _RecordIndex(
        data,
        delimiter_offsets,
        line_breaks[:-1][is_nonempty],
        np.diff(line_breaks)[is_nonempty],
    )


def _split_into_chunks(
    content: bytes, known_columns: Sequence[str], chunk_size: int
) -> list[dict]:
    """Validate a file and return one header row plus one row per chunk of up to ``chunk_size`` records."""
    try:
        content.decode()
    except UnicodeDecodeError as exc:
        raise UnreadableFileError("the text is not UTF-8") from exc
    records = _index_records(content.removeprefix(codecs.BOM_UTF8))
    if not len(records.firsts):
        raise UnreadableFileError("there is no header")
    if records.widths.max() > records.widths[0]:
        raise UnreadableFileError("a record is longer than the header")
    names = repair_header(
        records.cells(
            pa.array(records.firsts[0] + np.arange(records.widths[0]))
        ).to_pylist()
    )
    positions = [
        names.index(name) if name in names else len(names) for name in known_columns
    ]
    positions += [
        pos
        for pos, name in enumerate(names)
        if pos not in positions and not is_junk_column(name)
    ]
    slot_by_pos = {pos: slot for slot, pos in enumerate(positions)}
    split_offsets = [*records.fences[records.firsts[1::chunk_size]], len(records.data)]
    chunks = [
        {
            "record_no": 1 + chunk_idx * chunk_size,
            "places": positions,
            "piece": records.data[start:stop].tobytes(),
        }
        for chunk_idx, (start, stop) in enumerate(itertools.pairwise(split_offsets))
    ]
    return [
        {
            "record_no": 0,
            "header": [(name, slot_by_pos.get(pos)) for pos, name in enumerate(names)],
        },
        *chunks,
    ]


def _chunk_end_offsets(pieces: pa.RecordBatch) -> np.ndarray:
    """Return each chunk's end offset in the concatenated buffer. Header and error rows count as zero bytes."""
    return np.cumsum(pc.binary_length(pieces["piece"]).fill_null(0))


def _batch_chunks(pieces: pa.RecordBatch) -> list[pa.RecordBatch]:
    _, batch_starts = np.unique(
        _chunk_end_offsets(pieces) // _BATCH_BYTES, return_index=True
    )
    return [
        pieces[start:stop]
        for start, stop in itertools.pairwise([*batch_starts, len(pieces)])
    ]


def _parse_chunks(pieces: pa.RecordBatch) -> pa.Array:
    """Parse each chunk into a list of records, selecting the column positions in ``places``.

    Every chunk starts with a line break, so chunks can be concatenated safely.
    """
    records = _index_records(b"".join(pieces["piece"].drop_null().to_pylist()))
    offsets = np.append(
        0,
        np.searchsorted(
            records.fences[records.firsts], _chunk_end_offsets(pieces), side="right"
        ),
    )
    positions = pieces["places"].take(
        np.repeat(np.arange(len(pieces)), np.diff(offsets))
    )
    row_idx = positions.value_parent_indices().to_numpy()
    col_idx = positions.flatten().to_numpy()
    cells = records.cells(
        pa.array(
            records.firsts[row_idx] + col_idx, mask=records.widths[row_idx] <= col_idx
        )
    )
    cells = pc.if_else(pc.is_in(cells, pa.array(MISSING_CELLS)), None, cells)
    return pa.ListArray.from_arrays(
        offsets, pa.ListArray.from_arrays(positions.offsets, cells)
    )


def parse_csv_files(files: DataFrame, known_columns: Sequence[str]) -> DataFrame:
    """Parse each file using its own header into rows of ``filepath``, ``record_no`` and ``cells``.

    ``cells`` holds ``known_columns`` in the given order, followed by the file's remaining columns.
    A cell is null if it is absent or matches a missing-value marker. Record 0 has ``header`` instead: each
    column's repaired name and its index in ``cells`` (null for junk columns). An unreadable file produces a
    single ``error`` row.
    """
    chunk_size = min(_RECORDS_PER_CHUNK, get_skew_threshold_rows(files.sparkSession))
    chunks = decode_files(
        files.select("filepath", "content"),
        lambda file: _split_into_chunks(file["content"], known_columns, chunk_size),
        "record_no bigint, header array<struct<name: string, slot: int>>, places array<int>, piece binary",
    )
    parsed = map_batches(
        chunks.repartition(
            get_shuffle_partitions(files.sparkSession), "filepath", "record_no"
        ),
        lambda batch: [pa.concat_arrays(map(_parse_chunks, _batch_chunks(batch)))],
        "records array<array<string>>",
        keep=["filepath", "record_no", "header", "error"],
    )
    return parsed.selectExpr(
        "*", "posexplode_outer(records) AS (position, cells)"
    ).selectExpr(
        "filepath",
        "record_no + coalesce(position, 0) AS record_no",
        "header",
        "cells",
        "error",
    )
