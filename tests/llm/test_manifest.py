"""Manifests against a tree built in one piece."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """(top, siblings of each leaf, level by level)"""
    siblings, above, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, place in enumerate(above):
            first = place // 8 * 8
            siblings[leaf] += nodes[first:place] + nodes[place + 1 : first + 8]
            above[leaf] = place // 8
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def plain_manifest(rows: list[tuple]) -> dict[str, tuple[str, str, str]]:
    groups = {}
    for group, order, leaf in rows:
        groups.setdefault(group, []).append(((order is not None, order or 0), leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for _, leaf in sorted(groups[g])]) for g in names}
    root, upper = plain_tree([trees[g][0] for g in names])
    return {
        leaf: (trees[g][0], root, "".join(own + upper[i]))
        for i, g in enumerate(names)
        for (_, leaf), own in zip(sorted(groups[g]), trees[g][1])
    }


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 1, "a": 8, "Z": 70, "é": 2}, {"en": 4097, "de": 65}, {f"g{i}": 1 for i in range(75)}])
def test_manifest_is_that_of_one_tree(spark, sizes):
    rows = [(g, i * 7 % n if i else None, sha(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, place long, leaf string").repartition(5, "leaf")
    found = manifest.build_manifest(leaves, "tree", "place")
    folded = manifest.folded_roots(found, "leaf", "folded").collect()
    assert {r.leaf: (r.subroot, r.root, r.proof.replace(".", "").replace(",", "")) for r in folded} == plain_manifest(rows)
    assert all(r.folded == r.root for r in folded)
    assert {r.leaf: (r.tree, r.place) for r in folded} == {leaf: (g, place) for g, place, leaf in rows}
    wrong = manifest.folded_roots(found.withColumn("other", F.lit(sha("other"))), "other", "folded")
    assert wrong.where("folded = root").count() == 0


def test_repeated_rows_and_empty_tables(spark):
    row = ("en", 1, sha("a"))
    leaves = spark.createDataFrame([row] * 3, "lang string, doc_id long, leaf string")
    found = manifest.build_manifest(leaves, "lang", "doc_id").collect()
    assert len(found) == 3 and {r.root for r in found} == {sha(*[sha("a")] * 3)}
    assert manifest.build_manifest(leaves.where("false"), "lang", "doc_id").count() == 0


def test_row_digests_tell_columns_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, None, "é"), (None, "", "x")], "a long, b string, c string")
    assert [r[0] for r in rows.select(manifest.row_digest(["a", "b", "c"])).collect()] == [sha("1:12:é-"), sha("1:1-2:é"), sha("-0:1:x")]
