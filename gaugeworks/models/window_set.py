"""Standardised run features, stored once in blocks from which tasks build sliding windows of any size."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from gaugeworks.models.sums import Finalize, Summarize, collect_sums
from gaugeworks.operators.batches import to_matrix
from gaugeworks.operators.windows import (
    HEALTHY_SHARE,
    HEALTHY_FALLBACK_THRESHOLD,
    split_into_overlapping_blocks,
)
from gaugeworks.workspace import materialize

# Metadata of the last run in a window.
METADATA_SCHEMA = "filename string, tool_key string, step_no bigint, c double, rul double, lifetime double, rul_share double"

_METADATA_COLUMNS = [field.split()[0] for field in METADATA_SCHEMA.split(", ")]
_RUN_BATCH_SIZE = 1024
_MAX_BATCH_VALUES = 1 << 22

# Converts stored ``features`` to a matrix with one row per run.
Vectors = Callable[[pa.Array], np.ndarray]


def window_tensor(x: pa.ListArray, size: int) -> np.ndarray:
    """Convert rows of ``size`` runs each to an array of shape (windows, runs, features)."""
    return to_matrix(x.flatten()).reshape(len(x), size, -1)


def few_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of blocks into slices whose windows fit in memory."""
    slice_ids = np.cumsum(batch["runs"].value_lengths()) // _RUN_BATCH_SIZE
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
    ):
        yield batch.slice(start, end - start)


@dataclass(frozen=True)
class WindowSelection:
    """Selects the windows of one size and data split (``side``) whose ``rul_share`` exceeds ``above``."""

    size: int
    side: str
    above: float = -np.inf

    def last_runs(self, blocks: pa.RecordBatch) -> np.ndarray:
        """Return the index of each selected window's last run within the flattened blocks."""
        runs = blocks["runs"].flatten()
        in_split = pc.equal(runs.field(f"side_{self.size}"), self.side).fill_null(False)
        return np.flatnonzero(
            in_split.to_numpy(False) & (runs.field("rul_share").to_numpy() > self.above)
        )

    def take(self, blocks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows, with shape (windows, runs, features), and their targets."""
        runs = blocks["runs"].flatten()
        end_indices = self.last_runs(blocks)
        x = to_matrix(runs.field("features"))[
            end_indices[:, None] + np.arange(1 - self.size, 1)
        ]
        return x, runs.field("rul_share").to_numpy()[end_indices]

    def take_runs(
        self, blocks: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`take`, but return deduplicated run vectors, each window's indices into them, and the targets."""
        runs = blocks["runs"].flatten()
        end_indices = self.last_runs(blocks)
        run_indices, inverse = np.unique(
            end_indices[:, None] + np.arange(1 - self.size, 1), return_inverse=True
        )
        return (
            to_matrix(runs.field("features"))[run_indices],
            inverse,
            runs.field("rul_share").to_numpy()[end_indices],
        )

    def flat_lots(
        self, blocks: pa.RecordBatch, vectors: Vectors = to_matrix
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield :meth:`last_runs` indices and their flattened windows, chunked to bound memory at any width."""
        if len(end_indices := self.last_runs(blocks)):
            features = blocks["runs"].flatten().field("features")
            chunk_size = max(
                _MAX_BATCH_VALUES // (self.size * vectors(features[:1]).shape[1]), 1
            )
            for chunk in np.split(
                end_indices, range(chunk_size, len(end_indices), chunk_size)
            ):
                run_indices, inverse = np.unique(
                    chunk[:, None] + np.arange(1 - self.size, 1), return_inverse=True
                )
                yield chunk, vectors(features.take(run_indices))[inverse].reshape(
                    len(chunk), -1
                )


@dataclass(frozen=True)
class WindowCounts:
    """Window counts per split for one window size, plus the number of healthy 'fit' windows."""

    fit: int
    validation: int
    test: int
    healthy: int

    @property
    def training(self) -> int:
        """Total number of windows from the training tools."""
        return self.fit + self.validation


@dataclass(frozen=True)
class WindowSet:
    """Sliding windows of several sizes that share storage.

    Each row of ``blocks`` holds consecutive ``runs`` of one tool and overlaps the previous block. A run's
    ``side_<size>`` is the data split of the window of that size ending at the run, or null if this block has none.
    If windows are only read through ``flat_lots``, ``features`` may use a compact encoding that ``vectors`` decodes.
    """

    blocks: DataFrame
    counts: dict[int, WindowCounts]
    width: int
    vectors: Vectors = to_matrix

    @classmethod
    def build(cls, runs: DataFrame, sizes: Sequence[int], width: int) -> "WindowSet":
        """Materialise blocks from runs with ``step_no``, ``width`` ``features`` and a ``side_<size>`` per size."""
        if not width:
            raise ValueError("No run has any signal feature")
        split_cols = [f"side_{size}" for size in sizes]
        masked_splits = (
            expr(f"IF(_lent OR step_no < {size}, NULL, side_{size}) AS side_{size}")
            for size in sizes
        )
        run = struct(
            "step_no",
            struct(*_METADATA_COLUMNS, *masked_splits, "features").alias("run"),
        )
        blocks = split_into_overlapping_blocks(runs, "step_no", max(sizes)).groupBy(
            "tool_key", "_block"
        )
        blocks = materialize(
            blocks.agg(sort_array(collect_list(run)).run.alias("runs")).select("runs")
        )
        counts_df = blocks.selectExpr("inline(runs)").selectExpr(
            *(
                f"""array(count_if({split} = 'fit'), count_if({split} = 'validation'), count_if({split} = 'test'),
                    count_if({split} = 'fit' AND rul_share > {HEALTHY_SHARE}))"""
                for split in split_cols
            )
        )
        return cls(
            blocks,
            {
                size: WindowCounts(*counts)
                for size, counts in zip(sizes, counts_df.first())
            },
            width,
        )

    def on_sides(self, *splits: str) -> DataFrame:
        """Return the blocks that contain a window in any of the given splits."""
        block_splits = concat(*(f"runs.side_{size}" for size in self.counts))
        return self.blocks.filter(arrays_overlap(block_splits, lit(list(splits))))

    def for_training(self) -> "WindowSet":
        """Materialise the training tools' blocks separately, for fits that make many passes over them."""
        return replace(self, blocks=materialize(self.on_sides("fit", "validation")))

    def sums(self, summarize: Summarize, finalize: Finalize | None = None) -> dict:
        """Run :func:`collect_sums` over the training tools' blocks. Test data never reaches the Python workers."""
        return collect_sums(
            self.on_sides("fit", "validation"),
            lambda batch: (
                term for blocks in few_blocks(batch) for term in summarize(blocks)
            ),
            finalize,
        )

    def validating_from(
        self, min_step_no: int, holdout_split: str = "validation"
    ) -> "WindowSet":
        """Exclude the windows in ``holdout_split`` that end before a tool's run ``min_step_no``."""

        def mask_early_holdout(run: Column) -> Column:
            splits = {f"side_{size}": run[f"side_{size}"] for size in self.counts}
            in_range = run.step_no >= min_step_no
            masked = (
                when((split != holdout_split) | in_range, split).alias(name)
                for name, split in splits.items()
            )
            return struct(
                *(run[name].alias(name) for name in (*_METADATA_COLUMNS, "features")),
                *masked,
            )

        return replace(
            self,
            blocks=self.blocks.select(
                transform("runs", mask_early_holdout).alias("runs")
            ),
        )

    def healthy(self, size: int) -> WindowSelection:
        """Select the early-life 'fit' windows, falling back to all 'fit' windows if there are too few."""
        has_enough = self.counts[size].healthy > HEALTHY_FALLBACK_THRESHOLD
        return (
            WindowSelection(size, "fit", HEALTHY_SHARE)
            if has_enough
            else WindowSelection(size, "fit")
        )

    def of_size(self, size: int) -> DataFrame:
        """Return one row per window of this size, with its split in ``side`` and exactly ``size`` runs in ``x``."""
        window_expr = f"""struct({", ".join(f"run.{name}" for name in _METADATA_COLUMNS)}, run.side_{size} AS side,
            slice(runs, place + {2 - size}, {size}).features AS x)"""
        array_expr = f"transform(runs, (run, place) -> IF(run.side_{size} IS NULL, NULL, {window_expr}))"
        return self.blocks.selectExpr(f"inline(array_compact({array_expr}))")
