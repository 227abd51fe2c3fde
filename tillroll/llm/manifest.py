"""A Merkle manifest of a dataset: one digest for all rows, and for each row a short proof that it is among them.

The tree is too large for one machine, so it is built by time-forward processing. Nodes have labels, children before
parents; every node sends its digest to its parent through a priority queue ordered by label, and is finished once the
queue has brought it all of its children's. A reversed sweep then hands each node's proof down to its children, and at
last to the rows. Between machines, a shuffle keyed by the labels of subtrees is the queue; inside a subtree it is a heap.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import join_null_safe
from tillroll.operators.ranks import global_row_number
from tillroll.session import checkpointed

CHILDREN = 8
# Levels that one task works through at a time: subtrees of up to 8**4 rows.
LEVELS = 4
SUBTREE = CHILDREN**LEVELS
# Rows in a row, by place, that share one entry of the table of group sizes.
_STRETCH = 1 << 16
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def levels_above(n: int) -> int:
    """Levels over n nodes in a row until one is left."""
    levels = 0
    while CHILDREN**levels < n:
        levels += 1
    return levels


def rise(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """(digest of the top, children of each inner node by label) of a subtree. Labels are (level, number in the level)."""
    queue = [((1, i // CHILDREN), i, d) for i, d in enumerate(digests)] if levels else []
    top, nodes = digests[0], {}
    while queue:
        label = queue[0][0]
        children = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        nodes[label] = children
        top = digest(children)
        level, number = label
        if level < levels:
            heapq.heappush(queue, ((level + 1, number // CHILDREN), number, top))
    return top, nodes


def descend(nodes: dict[tuple[int, int], list[str]], n: int, levels: int, proof: str) -> list[str]:
    """The proof of each of n rows of a subtree, from that of its top.

    A proof has one step for each level, the row's own first: the siblings on the left, a dot, those on the right, a comma.
    """
    proofs = {(levels, 0): proof}
    for (level, number), children in reversed(nodes.items()):
        above = proofs.pop((level, number))
        for i in range(len(children)):
            step = f"{''.join(children[:i])}.{''.join(children[i + 1 :])},"
            proofs[level - 1, number * CHILDREN + i] = step + above
    return [proofs[0, i] for i in range(n)]


def fold(leaf: str, proof: str) -> str:
    """The root that follows from a row's digest and its proof."""
    for step in proof.split(",")[:-1]:
        left, _, right = step.partition(".")
        leaf = digest((left, leaf, right))
    return leaf


_NODE = "tree long, place long, size long, digest string"


def _rise_task(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    tree, place, size = (table[c][0].as_py() for c in ("tree", "place", "size"))
    top, _ = rise(table["digest"].to_pylist(), min(LEVELS, levels_above(size)))
    return pa.table({"tree": [tree], "place": [place // SUBTREE], "size": [-(-size // SUBTREE)], "digest": [top]})


def _descend_task(key: tuple, table: pa.Table, above: pa.Table) -> pa.Table:
    """The rows of a subtree with their proofs. above: the one row that holds the proof of its top."""
    table = table.sort_by("place")
    levels = min(LEVELS, levels_above(table["size"][0].as_py()))
    _, nodes = rise(table["digest"].to_pylist(), levels)
    proofs = descend(nodes, len(table), levels, above["proof"][0].as_py())
    subroot = pa.array([above["subroot"][0].as_py()] * len(table), pa.string())
    return table.append_column("subroot", subroot).append_column("proof", pa.array(proofs, pa.string()))


def _subtrees(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("subtree", F.floor(F.col("place") / SUBTREE))


def _risen(leaves: DataFrame) -> list[DataFrame]:
    """Nodes (tree, place, size of the level, digest): the leaves, then the tops of their subtrees, up to one per tree."""
    layers = [leaves]
    while (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        tops = _subtrees(layers[-1].select("tree", "place", "size", "digest")).groupBy("tree", "subtree")
        layers.append(tops.applyInArrow(_rise_task, _NODE).transform(checkpointed))
    return layers


def _descended(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with subroot and proof. tops: the same for each tree's top, (tree, subtree 0, subroot, proof)."""
    for number, layer in enumerate(reversed(layers[:-1])):
        nodes = _subtrees(layer)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", subroot string, proof string"
        # Each side has one group for each subtree: its nodes here, the proof of its top there.
        found = nodes.groupBy("tree", "subtree").cogroup(tops.groupBy("tree", "subtree")).applyInArrow(_descend_task, schema)
        if number == len(layers) - 2:
            return found.drop("subtree")
        tops = found.select("tree", F.col("place").alias("subtree"), "subroot", "proof")
    return layers[0].join(tops.drop("subtree"), "tree")


def _placed(rows: DataFrame, by: str, order: Sequence[str]) -> DataFrame:
    """The rows with tree (a number for each value of `by`, null included), place in it from 0, and size of the tree.

    Sizes are joined back by stretches of rows, so a value that most rows have isn't one join key.
    """
    placed = global_row_number(rows, [F.col(c).asc_nulls_first() for c in (by, *order)], "_at")
    placed = placed.withColumn("_stretch", F.floor(F.col("_at") / _STRETCH)).transform(checkpointed)
    stretches = placed.groupBy(by, "_stretch").agg(F.min("_at").alias("tree"), F.count("*").alias("size"))
    trees = stretches.groupBy(by).agg(F.min("tree").alias("tree"), F.sum("size").alias("size"))
    stretches = join_null_safe(stretches.select(by, "_stretch"), trees, [by], "inner")
    return join_null_safe(placed, stretches, [by, "_stretch"], "inner").withColumn("place", F.col("_at") - F.col("tree")).drop("_at", "_stretch")


def row_digest(columns: Sequence[str], **changed: F.Column) -> F.Column:
    """SHA-256 of a row's columns: each its length in bytes, a colon and its value, or a dash for null."""
    parts = []
    for name in columns:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def build_manifest(leaves: DataFrame, group_col: str, order_col: str, leaf_col: str = "leaf") -> DataFrame:
    """Every row of the table with its group's digest (subroot), the digest of all (root) and its proof.

    leaves has the digest of each row in leaf_col. Rows of one group stand in the order of order_col, null first, equal ones
    by digest; every eight in a row make a node, until one is left. The groups' digests, null first and then in the order of
    their bytes, make the root in the same way. `fold` turns a row's digest and its proof into the root again. Columns
    other than these keep their names and values. An empty table gives an empty result.
    """
    # Short names, so that none clashes with those used here.
    names = {c: "digest" if c == leaf_col else f"c{i}" for i, c in enumerate(leaves.columns)}
    rows = leaves.select(*(F.col(f"`{c}`").alias(short) for c, short in names.items()))
    group = names[group_col]
    layers = _risen(_placed(checkpointed(rows), group, [names[order_col], "digest"]).transform(checkpointed))

    tops = layers[-1].select("tree", F.col("digest").alias("subroot"))
    groups = layers[0].where("place = 0").select("tree", group).join(tops, "tree").withColumnRenamed("tree", "own")
    subroots = groups.withColumns({"one": F.lit(0), "digest": F.col("subroot")})
    upper = _risen(_placed(subroots, "one", [group]).drop("subroot").transform(checkpointed))
    found = upper[-1].select("digest").first()
    root = F.lit(found.digest if found else None).cast("string")
    start = upper[-1].select("tree", F.lit(0).cast("long").alias("subtree"), F.col("digest").alias("subroot"), F.lit("").alias("proof"))
    of_groups = _descended(upper, start).select(
        F.col("own").alias("tree"), F.lit(0).cast("long").alias("subtree"), F.col("digest").alias("subroot"), "proof"
    )
    proved = _descended(layers, of_groups.transform(checkpointed))
    return proved.select(*(F.col(short).alias(c) for c, short in names.items()), "subroot", root.alias("root"), "proof")


def folded_roots(rows: DataFrame, leaf_col: str, name: str) -> DataFrame:
    """The rows with the root that follows from leaf_col and proof, to compare with the true one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [fold(leaf, proof) for leaf, proof in zip(batch[leaf_col].to_pylist(), batch["proof"].to_pylist(), strict=True)]
            yield batch.append_column(name, pa.array(roots, pa.string()))

    return rows.mapInArrow(run, rows.withColumn(name, F.lit("")).schema)


COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents by language, and whether each still matches after a third of the texts changed case."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    leaf = row_digest(COLUMNS)
    changed = row_digest(COLUMNS, text=F.translate("text", _CAPITALS, _SMALL))
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(altered, changed).alias("changed"))
    rows = build_manifest(leaves, "lang", "doc_id").withColumn("changed", F.coalesce("changed", "leaf"))
    return folded_roots(rows.drop("lang"), "changed", "folded_root").select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.translate("proof", ".,", "").cast("binary"), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
