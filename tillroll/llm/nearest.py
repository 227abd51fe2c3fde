"""Exact top-k search by inner product with M-trees.

Vectors are dealt to shards around a fixed number of routing vectors, and each shard is a tree: inner nodes have children,
pages have neighbouring vectors, and all have a centre, a covering radius and the distance of the centre from that of the
parent. A query visits the nodes best first and stops when the triangle inequality shows that none left can hold a better
vector.

A largest inner product becomes a smallest distance by one more component that brings all vectors of a shard to the same
length (the query has 0 there).
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpointed

ROUTES = 64
SHARD_ROWS = 50_000
PAGE_ROWS = 256
FANOUT = 16
QUERY_BLOCK = 1024
_LIMIT = (1 << 63) - 1


def quantised(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vec): each component x as floor(256 x), in a 64-bit integer (larger ones count as the largest).

    Vectors that are null or hold null, NaN or infinite components are left out.
    """
    usual = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & usual).select(
        F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * 256)).alias("vec")
    )


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Rows of a list column; shorter ones are filled with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def _pages(table: pa.Table) -> pa.Table:
    """The M-tree of a shard, one row for each node. Inner nodes have children, leaf pages have vectors."""
    ids, vectors = table["vec_id"].to_numpy(), _matrix(table["vec"])
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    norms = (vectors.astype(float) ** 2).sum(1)
    lifted = np.hstack([vectors, np.sqrt(norms.max() - norms)[:, None]])
    nodes: list[dict] = []

    def grow(rows: np.ndarray, parent: int) -> None:
        """Deal the rows of a node to the nearest of a few of them, until they fit a page."""
        centre = lifted[rows].mean(0)
        own = _distances(lifted[rows], centre[None])[:, 0]
        above = np.frombuffer(nodes[parent]["centre"]) if nodes else centre
        number = len(nodes)
        node = {"node": number, "parent": parent, "centre": centre.tobytes(), "radius": float(own.max()), "length": float(norms.max())}
        nodes.append(node | {"parent_distance": float(np.linalg.norm(centre - above)), "ids": None, "distances": None, "vectors": None})
        if len(rows) > PAGE_ROWS:
            picks = lifted[rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
            nearest = _distances(lifted[rows], np.unique(picks, axis=0)).argmin(1)
            groups = [rows[nearest == k] for k in np.unique(nearest)]
            if len(groups) == 1:  # copies of one vector
                groups = np.array_split(rows, min(FANOUT, -(-len(rows) // PAGE_ROWS)))
            for group in groups:
                grow(group, number)
        else:
            near = np.argsort(own, kind="stable")
            page = {"ids": ids[rows[near]], "distances": own[near], "vectors": vectors[rows[near]]}
            nodes[number] |= {name: values.tobytes() for name, values in page.items()}

    grow(np.arange(len(ids)), 0)
    shard = pa.array(np.full(len(nodes), table["shard"][0].as_py()), pa.int32())
    columns = {name: pa.array([n[name] for n in nodes], kind) for name, kind in _NODE.items()}
    return pa.table({"shard": shard, **columns})


_NODE = {"node": pa.int32(), "parent": pa.int32(), "parent_distance": pa.float64(), "radius": pa.float64(), "length": pa.float64()}
_NODE |= dict.fromkeys(["centre", "ids", "distances", "vectors"], pa.binary())
_PAGE = (
    "shard int, node int, parent int, parent_distance double, radius double, length double, centre binary, ids binary, "
    "distances binary, vectors binary"
)


class _Tree:
    """The nodes of a shard's M-tree by number."""

    def __init__(self, pages: pa.Table):
        pages = pages.sort_by("node")
        columns = {name: pages[name].to_pylist() for name in _NODE}
        self.centres = np.array([np.frombuffer(c) for c in columns["centre"]])
        self.width = self.centres.shape[1] - 1
        self.radius, self.parent_distance = np.array(columns["radius"]), np.array(columns["parent_distance"])
        self.length = columns["length"][0]
        parents = np.array(columns["parent"])
        parents[0] = -1
        order = np.argsort(parents, kind="stable")
        ends = np.searchsorted(parents[order], np.arange(len(parents) + 1))
        self.children = [order[a:b] for a, b in zip(ends, ends[1:])]
        self.ids = [None if x is None else np.frombuffer(x, np.int64) for x in columns["ids"]]
        self.distances = [None if x is None else np.frombuffer(x) for x in columns["distances"]]
        self.vectors = [None if x is None else np.frombuffer(x, np.int64).reshape(-1, self.width) for x in columns["vectors"]]


def _products(vectors: np.ndarray, asked: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products. Where 64 bits might not hold them, Python's integers do, and the results stop at 64 bits."""
    if largest < _LIMIT:
        return vectors @ asked
    exact = vectors.astype(object) @ asked.astype(object)
    return np.array([max(-_LIMIT, min(_LIMIT, x)) for x in exact], np.int64)


def _search(k: int, pages: pa.Table, queries: pa.Table) -> pa.Table:
    """The k best vectors of one shard for each query of a block, best nodes first.

    `least` is a score that k vectors of other shards are known to reach; it bounds the search from its start.
    """
    found = {"query_id": [], "vec_id": [], "score": []}
    if pages.num_rows and queries.num_rows:
        tree = _Tree(pages)
        query_ids, asked = queries["vec_id"].to_numpy(), _matrix(queries["vec"], tree.width)[:, : tree.width]
        known = queries["least"].to_pylist()
        lifted = np.hstack([asked.astype(float), np.zeros((len(asked), 1))])
        for q, point in enumerate(lifted):
            own_length = float((point**2).sum())
            largest = 2 * np.sqrt(own_length * tree.length)

            def reach(score: int) -> float:
                """Distance within which all vectors lie that score as much, with room for rounding."""
                square = own_length + tree.length - 2 * score
                return np.sqrt(max(square, 0) + 1e-12 * (own_length + tree.length)) * (1 + 1e-9) + 1e-3

            best: list[tuple[int, int]] = []  # (score, -vec_id), the worst first
            limit = np.inf if known[q] is None else reach(known[q])
            root = float(np.linalg.norm(point - tree.centres[0]))
            queue = [(max(root - tree.radius[0], 0.0), 0, root)]
            while queue and queue[0][0] <= limit:
                _, node, distance = heapq.heappop(queue)
                if tree.ids[node] is None:
                    # Distances stored with the children rule some out before theirs to the query is computed.
                    children = tree.children[node]
                    children = children[np.abs(distance - tree.parent_distance[children]) - tree.radius[children] <= limit]
                    to_centres = np.linalg.norm(tree.centres[children] - point, axis=1)
                    bounds = np.maximum(to_centres - tree.radius[children], 0)
                    for entry in zip(bounds.tolist(), children.tolist(), to_centres.tolist(), strict=True):
                        if entry[0] <= limit:
                            heapq.heappush(queue, entry)
                    continue
                close = np.abs(tree.distances[node] - distance) <= limit
                scores = _products(tree.vectors[node][close], asked[q], largest)
                candidates = tree.ids[node][close]
                if len(best) == k:
                    better = scores >= best[0][0]
                    scores, candidates = scores[better], candidates[better]
                if len(scores) > 4 * k:
                    top = scores >= np.partition(scores, -k - 1)[-k - 1]
                    scores, candidates = scores[top], candidates[top]
                for score, vec_id in zip(scores.tolist(), candidates.tolist(), strict=True):
                    if vec_id != query_ids[q]:
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -vec_id))
                if len(best) == k:
                    limit = min(limit, reach(best[0][0]))
            found["query_id"] += [query_ids[q]] * len(best)
            found["vec_id"] += [-i for _, i in best]
            found["score"] += [score for score, _ in best]
    return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})


def top_k(vectors: DataFrame, queries: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where queries (a condition on vec_id) holds, the k other rows of largest inner product.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller id, and a query with fewer others gets all.
    Products are taken of the quantised vectors; a shorter vector counts as filled up with zeros. Rows that repeat an id
    count once each as candidates, and an id is never its own answer. Null ids take no part.

    The routing vectors are a fixed number, so they go to every task; large regions are split into several shards.
    """
    rows = quantised(vectors, id_col, vector_col).where(F.col("vec_id").isNotNull()).transform(checkpointed)
    routes = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(ROUTES).toArrow()
    centres = _matrix(routes["vec"]).astype(float) if routes.num_rows else np.zeros((1, 0))

    def route(batches):
        for batch in batches:
            own = _matrix(pa.chunked_array([batch["vec"]]), centres.shape[1])[:, : centres.shape[1]].astype(float)
            region = pa.array(_distances(own, centres).argmin(1), pa.int32()) if len(own) else pa.array([], pa.int32())
            yield batch.append_column("region", region)

    routed = rows.mapInArrow(route, "vec_id long, vec array<long>, region int")
    sizes = routed.groupBy("region").agg(F.count("*").alias("n")).orderBy("region").toArrow().to_pylist()
    # Neighbouring regions share a shard; one that is too large for a shard gets several.
    first, parts, held, shards = [0] * ROUTES, [1] * ROUTES, 0, 0
    for size in sizes:
        if held and held + size["n"] > SHARD_ROWS:
            shards, held = shards + 1, 0
        region, held = size["region"], held + size["n"]
        first[region], parts[region] = shards, -(-size["n"] // SHARD_ROWS)
        if parts[region] > 1:
            shards, held = shards + parts[region], 0
    at = F.col("region")
    shard = F.get(F.array(*map(F.lit, first)), at) + F.pmod(F.xxhash64("vec_id"), F.get(F.array(*map(F.lit, parts)), at))
    pages = routed.select("vec_id", "vec", shard.cast("int").alias("shard")).groupBy("shard").applyInArrow(_pages, _PAGE).transform(checkpointed)

    # Each query starts in the shard where its own vector lies. The score that it finds there bounds the search of the others.
    asked = routed.where(queries).select("vec_id", "vec", shard.cast("int").alias("home")).dropDuplicates(["vec_id"])
    asked = asked.transform(checkpointed)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    copies = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")

    def search(wanted: DataFrame) -> DataFrame:
        return copies.cogroup(wanted.groupBy("shard", "block")).applyInArrow(
            lambda p, q: _search(k, p, q), "query_id long, vec_id long, score long"
        )

    none = F.lit(None).cast("long").alias("least")
    best = search(asked.select("vec_id", "vec", F.col("home").alias("shard"), block, none))
    if shards:
        best = best.transform(checkpointed)
        reached = best.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
        others = F.filter(F.sequence(F.lit(0), F.lit(shards)), lambda x: x != F.col("home"))
        elsewhere = asked.join(reached, "vec_id", "left").select("vec_id", "vec", F.explode(others).alias("shard"), block, "least")
        best = best.union(search(elsewhere))
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k)
    return (
        best.groupBy("query_id")
        .agg(ranked.alias("best"))
        .select("query_id", F.posexplode("best").alias("rank", "row"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "row.vec_id", (-F.col("row.minus")).alias("score"))
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)
