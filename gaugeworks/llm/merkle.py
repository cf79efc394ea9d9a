"""Merkle manifests: a root digest that commits to a whole table, with a compact inclusion proof for each row.

Rows are the leaves of one tree per group, and the groups' *subroots* are the leaves of a top-level tree. Nodes are
content-addressed: each record maps a digest to its children, independent of the node's position. A record also
inlines several levels of descendants, so a single join on the digest traverses all of them.

A proof is built by traversing from the root. At each level, the next digit of the leaf's rank selects a child, and
its siblings are appended to the path. The reversed path is the proof. Requests with a common rank prefix share
lookups, so each node is looked up at most once per occurrence, and proofs reach their full size only after the last
shuffle. Two releases are diffed by traversing both and pruning subtrees with matching digests. Everything uses native
Spark expressions, and document text is never shuffled.
"""

import functools
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from gaugeworks.functions.text import quoted
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.ranking import with_rank
from gaugeworks.sources.storage import literal, read_bytes, write_bytes, write_table
from gaugeworks.workspace import materialize, run_concurrently

# Document columns, in the order they are hashed into a leaf.
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH_SCHEMA = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Layout:
    """Merkle tree configuration: the ``fields`` to hash, the grouping column ``by`` and each node's ``fan_out``.

    ``record_levels`` is the number of tree levels per stored record. It does not affect any digest.
    """

    fields: Sequence[str] = DOCUMENT_FIELDS
    by: str = "lang"
    fan_out: int = 2
    record_levels: int = 6

    def __post_init__(self):
        object.__setattr__(self, "fields", tuple(self.fields))
        if self.fan_out < 2 or self.record_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a record for one level"
            )

    @property
    def span(self) -> int:
        """The number of nodes in the lowest level of a full record."""
        return self.fan_out**self.record_levels

    def tiers(self, n_leaves: int) -> int:
        """Return the number of records on a root-to-leaf path in a tree with ``n_leaves`` leaves (at least one)."""
        return 1 if n_leaves <= self.span else 1 + self.tiers(-(-n_leaves // self.span))

    def leaf(self) -> Column:
        """Compute a row's digest. Each field is encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
        values = (col(quoted(name)).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )


DOCUMENT_LAYOUT = Layout()


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof, without reading the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, siblings: sha2(concat(siblings.before, node, siblings.after), 256),
    )


def _build_trees(
    nodes: DataFrame, layout: Layout, tiers: range
) -> tuple[DataFrame, list[DataFrame]]:
    """Build trees bottom-up and return each ``tree``'s root ``digest`` along with the records for each tier.

    ``nodes`` holds each leaf's ``tree``, ``rank`` and ``digest``, and its tree's leaf count as ``size``.
    """

    def prepend_parent_level(levels: Column, _: Column) -> Column:
        starts = sequence(lit(1), size(levels[0]), lit(layout.fan_out))
        payloads = transform(
            starts,
            lambda start: array_join(F.slice(levels[0], start, layout.fan_out), ""),
        )
        return array_prepend(
            levels, transform(payloads, lambda payload: sha2(payload, 256))
        )

    level_spans = lit([layout.fan_out**level for level in range(layout.record_levels)])
    non_root_spans = F.filter(level_spans, lambda span: span < col("size"))
    base_level = array(sort_array(collect_list(struct("rank", "digest"))).digest).cast(
        "array<array<string>>"
    )
    records = []
    for tier in tiers:
        blocks = nodes.groupBy(
            "tree", "size", expr(f"rank DIV {layout.span} AS rank")
        ).agg(base_level.alias("levels"))
        subtrees = materialize(
            blocks.withColumn(
                "levels", aggregate(non_root_spans, "levels", prepend_parent_level)
            )
        )
        root_expr = "levels[0][0] AS digest"
        levels_expr = f"slice(levels, 2, {layout.record_levels}) AS levels"
        records.append(
            subtrees.filter("size > 1")
            .selectExpr(f"{tier} AS tier", root_expr, levels_expr)
            .distinct()
        )
        nodes = subtrees.selectExpr(
            "tree", f"(size - 1) DIV {layout.span} + 1 AS size", "rank", root_expr
        )
    return nodes.select("tree", "digest"), records


def _lookup_leaf_paths(
    requests: DataFrame,
    roots: DataFrame,
    records: DataFrame,
    layout: Layout,
    tiers: range,
) -> DataFrame:
    """Add the leaf ``digest`` and root-to-leaf ``path`` for each requested ``tree`` and ``rank``.

    ``roots`` holds the ``digest`` and ``path`` of each tree's root. Its other columns are propagated unchanged.
    """
    if not tiers:
        return join_lookup(
            requests, roots.withColumn("rank", lit(0).cast("long")), ["tree", "rank"]
        )
    requests = requests.withColumn("ancestor", expr(f"rank DIV {layout.span}"))
    ancestors = (
        requests.filter("rank IS NOT NULL")
        .selectExpr("tree", "ancestor AS rank")
        .distinct()
    )
    ancestor_paths = _lookup_leaf_paths(
        ancestors, roots, records, layout, tiers[1:]
    ).withColumnRenamed("rank", "ancestor")
    # A tree too shallow for this tier has no record in it and passes through the left join unchanged.
    expanded = join_lookup(
        ancestor_paths,
        records.filter(col("tier") == tiers[0]).drop("tier"),
        ["digest"],
        "left",
    )

    offset = f"int(rank % {layout.span})"
    fan_out = layout.fan_out
    child_indices = f"transform(levels, (nodes, depth) -> int({offset} DIV int(pow({fan_out}, size(levels) - 1 - depth))))"
    siblings = f"""zip_with(levels, {child_indices}, (nodes, child) -> struct(
        array_join(slice(nodes, child - child % {fan_out} + 1, child % {fan_out}), '') AS before,
        array_join(slice(nodes, child + 2, {fan_out - 1} - child % {fan_out}), '') AS after))"""
    updates = {
        "digest": expr(f"IF(levels IS NULL, digest, element_at(levels, -1)[{offset}])"),
        "path": expr(f"IF(levels IS NULL, path, concat(path, {siblings}))"),
    }
    return (
        join_lookup(requests, expanded, ["tree", "ancestor"], "left")
        .withColumns(updates)
        .drop("ancestor", "levels")
    )


def _diff_leaves(roots: DataFrame, records: DataFrame, tiers: range) -> DataFrame:
    """Propagate each root's count delta (``surplus``) to its leaves, pruning nodes whose deltas sum to 0."""

    def sum_deltas(nodes: DataFrame) -> DataFrame:
        return materialize(
            nodes.groupBy("digest")
            .agg(F.sum("surplus").alias("surplus"))
            .filter("surplus != 0")
        )

    child_deltas = "transform(children, child -> struct(child AS digest, surplus))"
    propagated_deltas = (
        f"inline(array_append({child_deltas}, struct(digest, -surplus AS surplus)))"
    )
    nodes = sum_deltas(roots)
    for tier in reversed(tiers):
        tier_records = records.filter(col("tier") == tier).selectExpr(
            "digest", "element_at(levels, -1) AS children"
        )
        expanded = join_lookup(tier_records, nodes, ["digest"]).distinct()
        nodes = sum_deltas(nodes.union(expanded.selectExpr(propagated_deltas)))
    return nodes


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is None if the table was empty.

    ``leaves`` holds each row's ``doc_id``, ``tree``, ``rank`` and ``digest``. ``subroots`` holds each ``tree``'s
    ``rank`` and ``digest``. ``records`` holds the descendant ``levels`` of each ``digest``. Records with a ``tier``
    below ``group_tiers`` belong to the group trees, and the rest, below ``all_tiers``, to the top-level tree.
    """

    root: str | None
    layout: Layout
    group_tiers: int
    all_tiers: int
    leaves: DataFrame
    subroots: DataFrame
    records: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, manifest_dir: str) -> "Manifest":
        """Load a manifest written by :func:`write_manifest`."""
        metadata = json.loads(read_bytes(spark, f"{manifest_dir}/manifest.json"))
        tables = {
            name: spark.read.parquet(literal(f"{manifest_dir}/{name}"))
            for name in ("leaves", "subroots", "records")
        }
        return cls(**metadata | {"layout": Layout(**metadata["layout"])} | tables)

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add ``leaf``, ``subroot``, ``root`` and ``proof`` to requests that identify a leaf by ``tree`` and ``rank``.

        For each level from the leaf up, a proof holds the concatenated sibling digests ``before`` and ``after`` the
        node. A request with a null rank gets only the root. Existing columns are preserved unless an output column
        has the same name.
        """
        inputs = requests.drop("leaf", "subroot", "root", "proof")
        keyed_requests = materialize(
            inputs.select("tree", "rank", struct("*").alias("request"))
        )
        top_tree_id = lit(0).alias("tree")
        root = lit(self.root).cast("string")
        root_df = keyed_requests.sparkSession.range(1).select(
            top_tree_id, root.alias("digest"), array().cast(_PATH_SCHEMA).alias("path")
        )
        groups = self.subroots.select(col("tree").alias("group"), top_tree_id, "rank")
        subroots = _lookup_leaf_paths(
            groups,
            root_df,
            self.records,
            self.layout,
            range(self.group_tiers, self.all_tiers),
        )
        group_roots = subroots.selectExpr(
            "group AS tree", "digest", "path", "digest AS subroot"
        )
        return _lookup_leaf_paths(
            keyed_requests,
            group_roots,
            self.records,
            self.layout,
            range(self.group_tiers),
        ).select(
            "request.*",
            col("digest").alias("leaf"),
            "subroot",
            root.alias("root"),
            reverse("path").alias("proof"),
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify each row against the root, returning ``doc_id``, the columns from :meth:`prove` and the result.

        ``folded_root`` is recomputed from the row's current digest and the proof of its stored ``leaf``. The row is
        ``verified`` if this equals the root. A row whose id is not in the manifest has no leaf and fails verification.
        If several leaves share a row's id (null ids match each other), the first with a matching digest is used,
        falling back to the first overall. Columns not hashed into the leaf are ignored.
        """
        first_position = F.min(struct("tree", "rank"))
        doc_digests, by_id = run_concurrently(
            docs.sparkSession,
            lambda: materialize(
                docs.select("doc_id", self.layout.leaf().alias("claimed"))
            ),
            lambda: materialize(
                self.leaves.groupBy("doc_id").agg(
                    first_position.alias("first"), count("*").alias("rows")
                )
            ),
        )
        duplicate_id_leaves = join_lookup(
            self.leaves,
            by_id.filter("rows > 1").select("doc_id"),
            ["doc_id"],
            "left_semi",
        )
        by_content = duplicate_id_leaves.groupBy(
            "doc_id", col("digest").alias("claimed")
        ).agg(first_position.alias("own"))
        joined = join_lookup(
            join_lookup(doc_digests, by_content, ["doc_id", "claimed"], "left"),
            by_id,
            ["doc_id"],
            "left",
        )
        requests = joined.withColumn("place", coalesce("own", "first")).select(
            "doc_id", "claimed", "place.*"
        )
        proofs = self.prove(requests).withColumn(
            "folded_root", compute_root_from_proof("claimed", "proof")
        )
        is_verified = coalesce(col("folded_root") == col("root"), lit(False))
        return proofs.withColumn("verified", is_verified).drop(
            "claimed", "tree", "rank"
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return the ``leaves`` whose ``doc_id`` is absent from ``docs``."""
        return join_lookup(
            self.leaves, docs.select("doc_id").distinct(), ["doc_id"], "left_anti"
        )

    def changes_since(self, earlier: "Manifest") -> DataFrame:
        """Return one row per ``doc_id`` that differs from an earlier release, using only the two manifests.

        ``n_added`` and ``n_removed`` count the id's rows found only in this release or only in the earlier one,
        including duplicates. ``change`` is 'added', 'removed', or 'changed' if both apply. Null is treated as an id,
        and an empty release has no rows. Only paths to modified rows are traversed, but an insert or delete also
        shifts the later rows in its group. Raises ValueError unless both manifests have the same layout and its
        fields include ``doc_id``.
        """
        if self.layout != earlier.layout or "doc_id" not in self.layout.fields:
            raise ValueError(
                "Only manifests of one layout whose leaves cover doc_id can be compared"
            )
        new_roots = self.subroots.selectExpr("digest", "1 AS surplus")
        old_roots = earlier.subroots.selectExpr("digest", "-1")
        tiers = range(max(self.group_tiers, earlier.group_tiers))
        leaf_deltas = _diff_leaves(
            new_roots.union(old_roots), self.records.union(earlier.records), tiers
        )
        doc_deltas = join_lookup(
            self.leaves.union(earlier.leaves).select("doc_id", "digest"),
            leaf_deltas,
            ["digest"],
        ).distinct()
        change_counts = doc_deltas.groupBy("doc_id").agg(
            expr("sum(greatest(surplus, 0)) AS n_added"),
            expr("sum(greatest(-surplus, 0)) AS n_removed"),
        )
        change_expr = "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'changed' END AS change"
        return change_counts.selectExpr("doc_id", change_expr, "n_added", "n_removed")


def write_manifest(
    docs: DataFrame, manifest_dir: str, layout: Layout = DOCUMENT_LAYOUT
) -> Manifest:
    """Build a Merkle manifest of ``docs`` and write it to ``manifest_dir``. Digests are hex-encoded SHA-256.

    Each group's leaves are sorted by ``doc_id``. The digests of every ``fan_out`` consecutive nodes (possibly fewer
    at the end of a level) are concatenated and hashed into a parent until one node remains. The subroots, sorted by
    group, are combined into the root in the same way. The root is independent of row order and partitioning.

    Texts are not truncated, and null and empty values hash differently in every field. Null groups and ids sort
    first. Every row is a leaf, and rows that share an id are sorted by digest. An empty table has no root. Other
    columns are ignored.
    """
    # Break ties by source partition so that heavily duplicated rows are ranked across many tasks, avoiding skew.
    tree = col(quoted(layout.by)).alias("tree")
    source_partition = spark_partition_id().alias("origin")
    hashed = materialize(
        docs.select("doc_id", tree, layout.leaf().alias("digest"), source_partition)
    )
    node_exprs = ("tree", "rank_no - 1 AS rank", "rank_no_total AS size", "digest")
    ranked = with_rank(hashed, ["doc_id", "digest", "origin"], ["tree"])
    leaves = write_table(
        ranked.selectExpr("doc_id", *node_exprs), f"{manifest_dir}/leaves"
    )
    n_groups, max_group_size = (
        leaves.filter("rank = 0").agg(count("*"), F.max("size")).first()
    )
    group_tiers = layout.tiers(max_group_size or 0)
    all_tiers = group_tiers + layout.tiers(n_groups)

    group_roots, group_records = _build_trees(leaves, layout, range(group_tiers))
    subroots = write_table(
        with_rank(group_roots, ["tree"]).selectExpr(*node_exprs),
        f"{manifest_dir}/subroots",
    )
    root_df, top_records = _build_trees(
        subroots.withColumn("tree", lit(0)), layout, range(group_tiers, all_tiers)
    )
    records = write_table(
        functools.reduce(DataFrame.union, group_records + top_records),
        f"{manifest_dir}/records",
    )

    metadata = {
        "root": root_df.first().digest if n_groups else None,
        "group_tiers": group_tiers,
        "all_tiers": all_tiers,
    }
    manifest_json = json.dumps(metadata | {"layout": asdict(layout)}, indent=1)
    write_bytes(
        docs.sparkSession, f"{manifest_dir}/manifest.json", manifest_json.encode()
    )
    return Manifest(
        **metadata, layout=layout, leaves=leaves, subroots=subroots, records=records
    )
