"""Exact search for the vectors with the highest inner product, over a metric tree in pages.

Inner products are no distances, but they order vectors as distances do once each vector has one more
component that brings all to one length: the nearest vector then has the highest product.

The tree's root holds routing vectors from a bounded sample. Every vector belongs to the nearest one, and
the vectors of a routing vector are cut into pages by their distance to it. So each page has an inner
and an outer radius, and a crowded region has many pages. Inside a page, smaller nodes have routing
vectors and covering radii of their own. A search visits the nearest nodes first. By the triangle
inequality, the stored distances tell which nodes, and which entries of a node, cannot be better than
what was found; their products are never computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.llm.common import stored
from starlathe.operators.rows import number_in_key

ROUTES = 64
PAGE = 8192
# Entries of a node inside a page, on average.
NODE = 256
# Queries that meet a page in one task.
QUERIES = 4096
SEED = 5


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id`` and ``vector`` (each component times ``scale``, rounded down), without null vectors and null or non-finite components."""
    number = lambda x: x.cast("double")
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(number(x)) | (F.abs(number(x)) == float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & ~unfit)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * number(x))).alias("vector")))


class Space:
    """Distances between vectors that are brought to one length by a further component; queries have none there."""

    def __init__(self, width: int, longest: float):
        self.width, self.longest = width, longest
        self.slack = 1e-6 * (1 + np.sqrt(longest))  # more than rounding can move a distance

    def matrix(self, vectors: pd.Series) -> np.ndarray:
        """Vectors as rows; shorter ones end in zeros."""
        rows = np.zeros((len(vectors), self.width))
        for i, vector in enumerate(vectors):
            rows[i, :len(vector)] = vector
        return rows

    def between(self, rows: np.ndarray, routes: np.ndarray) -> np.ndarray:
        """Distance of each stored vector to each routing vector."""
        own, other = (rows ** 2).sum(1), (routes ** 2).sum(1)
        raised = np.sqrt(np.maximum(self.longest - own, 0))[:, None] - np.sqrt(np.maximum(self.longest - other, 0))
        return np.sqrt(np.maximum(own[:, None] + other - 2 * rows @ routes.T + raised ** 2, 0))

    def from_queries(self, queries: np.ndarray, routes: np.ndarray) -> np.ndarray:
        """Distance of each query to each stored vector."""
        return np.sqrt(np.maximum((queries ** 2).sum(1)[:, None] + self.longest - 2 * queries @ routes.T, 0))


class Page:
    """The nodes of one page. A node's entries stand in the order of their distance to its routing vector."""

    def __init__(self, space: Space, ids: np.ndarray, rows: np.ndarray):
        self.space = space
        chosen = np.random.default_rng(SEED).permutation(len(rows))[:-(-len(rows) // NODE)]
        self.routes = rows[chosen]
        far = space.between(rows, self.routes)
        nearest = far.argmin(1)
        self.nodes = []
        for i in range(len(chosen)):
            members = np.flatnonzero(nearest == i)
            members = members[np.argsort(far[members, i], kind="stable")]
            self.nodes.append((far[members, i], ids[members], rows[members]))
        self.radius = np.array([parts[0][-1] if len(parts[0]) else -np.inf for parts in self.nodes])

    def best(self, query_id: int, query: np.ndarray, far: np.ndarray, reach: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best entries no farther than ``reach``; ``far`` has the query's distance to each node."""
        base = float(query @ query) + self.space.longest
        scores, ids = np.empty(0), np.empty(0, np.int64)
        nearest = far - self.radius
        for i in np.argsort(nearest, kind="stable"):
            if nearest[i] > reach + self.space.slack:
                break
            parents, members, rows = self.nodes[i]
            first, last = np.searchsorted(parents, (far[i] - reach - self.space.slack, far[i] + reach + self.space.slack))
            found = rows[first:last] @ query
            other = members[first:last] != query_id
            if len(scores) == k:
                other &= found >= scores[-1]
            if other.any():
                scores, ids = np.concatenate([scores, found[other]]), np.concatenate([ids, members[first:last][other]])
                order = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[order], ids[order]
                if len(scores) == k:
                    reach = min(reach, float(np.sqrt(max(base - 2 * scores[-1], 0))))
        return scores, ids


def search_page(space: Space, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Search one page for a block of queries."""
    def search(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or entries.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        page = Page(space, entries["vec_id"].to_numpy(np.int64), space.matrix(entries["vector"]))
        rows = space.matrix(queries["vector"])
        found = [page.best(*query, k) for query in zip(queries["query_id"], rows, space.from_queries(rows, page.routes), queries["reach"])]
        return pd.DataFrame({"query_id": np.repeat(queries["query_id"].to_numpy(), [len(ids) for _, ids in found]),
                             "vec_id": np.concatenate([ids for _, ids in found]),
                             "score": np.concatenate([scores for scores, _ in found]).astype(np.int64)})
    return search


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """For each query, the ``k`` vectors with the highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, whole numbers whose products stay below 2^53; further columns are left out. Equal
    scores are ranked by id. A vector is no match for a query with its own id. Shorter vectors count as ending in zeros.
    Rows with a null id or vector take no part; rows that repeat an id are matches of their own, and as a query the
    smallest of them counts. Where there are fewer than ``k`` vectors, all are returned, and none for an empty table.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    entries = stored(vectors.where(usable).select("vec_id", "vector"), "vectors")
    asked = queries.where(usable).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = entries.agg(F.max(F.size("vector")), F.max(square)).first()
    width = max(width or 0, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
    space = Space(width, longest or 0.0)
    sample = entries.orderBy(F.xxhash64("vec_id", F.lit(SEED)), "vec_id").limit(ROUTES).select("vector").toPandas()["vector"]
    routes = space.matrix(sample)
    if not len(routes):
        return entries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score"))

    def to_nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            far = space.between(space.matrix(batch), routes)
            yield pd.DataFrame({"route": far.argmin(1), "far": far.min(1)})

    def to_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(space.from_queries(space.matrix(batch), routes)))

    place = udf(to_nearest, "route int, far double", pd.DataFrame)("vector")
    placed = number_in_key(entries.select("vec_id", "vector", place.alias("place")).select("vec_id", "vector", "place.*"),
                           ["route"], ["far", "vec_id"], "at", start=0)
    paged = stored(placed.select("vec_id", "vector", "route", "far", F.floor(F.col("at") / PAGE).alias("page")), "pages")
    directory = stored(paged.groupBy("route", "page").agg(F.min("far").alias("inner"), F.max("far").alias("outer")), "directory")
    asked = stored(asked.withColumn("fars", udf(to_all, "array<double>", pd.Series)("vector")), "queries")
    blocks = max(1, -(-asked.count() // QUERIES))
    # each query and the least distance that an entry of each page can have
    away = (asked.select("query_id", F.posexplode("fars").alias("route", "off")).join(directory, "route")
            .select("query_id", "route", "page", "off", F.greatest(F.lit(0.0), F.col("off") - F.col("outer"), F.col("inner") - F.col("off")).alias("least")))

    def searched(visits: DataFrame) -> DataFrame:
        """Visits (``query_id``, ``route``, ``page``, ``reach``) in blocks of queries, each with a copy of the page."""
        tile = ["route", "page", "block"]
        left = (visits.join(asked.select("query_id", "vector"), "query_id")
                .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")))
        right = paged.select("vec_id", "vector", "route", "page", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        return (left.groupBy(tile).cogroup(right.groupBy(tile))
                .applyInPandas(search_page(space, k), "query_id long, vec_id long, score long"))

    home = away.groupBy("query_id").agg(F.min_by(F.struct("route", "page"), F.struct("least", "off", "page")).alias("home"))
    first = stored(searched(home.select("query_id", "home.*", F.lit(float("inf")).alias("reach"))), "nearest_page")
    squared = (asked.withColumn("square", square).select("query_id", "square")
               .join(first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("worst")), "query_id", "left"))
    reach = F.when(F.col("n") == k, F.sqrt(F.greatest(F.lit(0.0), F.col("square") + space.longest - 2 * F.col("worst")))).otherwise(float("inf"))
    others = (away.join(home, "query_id").where("route != home.route OR page != home.page").join(squared.select("query_id", reach.alias("reach")), "query_id")
              .where(F.col("least") <= F.col("reach") + space.slack).select("query_id", "route", "page", "reach"))
    return best_of(first.unionByName(searched(others)), k).select("query_id", "rank", "vec_id", "score")


def udf(function: Callable, returns: str, kind: type) -> Callable[..., Column]:
    """A function over batches of one column as a Spark expression."""
    function.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[kind]}
    return F.pandas_udf(function, returns)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of the ``embeddings`` table, in units of 1/64."""
    vectors = stored(whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 64), "whole_vectors")
    return top_matches(vectors.where("vec_id % 20 = 0"), vectors)
