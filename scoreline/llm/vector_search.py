"""Exact top-k inner products over an impact-ordered index.

Components are whole numbers.  The index of a block of vectors has posting lists:
for each level of impact (the size of a component, rounded to a few levels) and each
dimension, the vectors with such a component.  Queries read the levels from the
highest impact down and add up partial scores.  How far a partial score can be from
the true one is bounded by the lengths of the query and of what is unread or rounded
away of the vector.  That bound proves which vectors can still be among the best k.
A query stops once scoring those in full costs less than reading on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.session import shared_root, table_path

#: Levels of impact, in equal steps up to the largest component of a block.
LEVELS = 16
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024
#: Queries that read the index together, few enough for their scores to stay in the processor's cache.
QUERIES_AT_ONCE = 32


def whole_components(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if one is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for every query row.

    ``vectors`` has vec_id and ``components`` (array<bigint>).  The score is the
    inner product; ties go to the smaller vec_id (null last).  Null or empty
    component arrays take no part, and vectors of different lengths are never
    compared.  Rows that repeat a vec_id are candidates for one another.
    """
    shared_root(vectors.sparkSession)
    rows = (vectors.where(F.size("components") > 0)
            .select(F.monotonically_increasing_id().alias("row"), "vec_id", "components",
                    F.size("components").alias("width"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .checkpoint())
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = counts[0] // VECTOR_BLOCK + 1, counts[1] // QUERY_BLOCK + 1
    own = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("is_query").withColumn("a", own(query_blocks)).withColumn("b", every(blocks))
    against = (rows.withColumn("is_query", F.lit(False)).withColumn("b", own(blocks))
               .withColumn("a", every(query_blocks)))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        return _search_block(block, k)

    best = (queries.unionByName(against).groupBy("width", "a", "b")
            .applyInPandas(search, "query_row bigint, query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_block(block: pd.DataFrame, k: int) -> pd.DataFrame:
    queries, vectors = block[block["is_query"]], block[~block["is_query"]]
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
    vectors = vectors.sort_values("vec_id", na_position="last")
    ask, have = np.stack(queries["components"].to_numpy()), np.stack(vectors["components"].to_numpy())
    own = vectors["row"].to_numpy()[:, None] == queries["row"].to_numpy()
    return pd.concat([
        pd.DataFrame({"query_row": queries["row"].iloc[i], "query_id": queries["vec_id"].iloc[i],
                      "vec_id": vectors["vec_id"].to_numpy()[members], "score": scores})
        for i, members, scores, _ in search_by_impact(ask, have, own, k)], ignore_index=True)


def impact_levels(vectors: np.ndarray) -> Iterator[tuple[list[tuple[int, float, np.ndarray]], np.ndarray]]:
    """The index of a block, from the highest impact down.

    Each level has its posting lists (dimension, impact, rows) and, for every vector, the
    length of what the levels so far leave of it.
    """
    step = max(np.abs(vectors).max() / LEVELS, 1)
    levels = np.minimum(np.abs(vectors) // step, LEVELS - 1)
    rest = vectors.astype(float)
    for level in range(LEVELS - 1, -1, -1):
        postings = []
        for impact in ((level + 0.5) * step, -(level + 0.5) * step):
            here = (levels == level) & (vectors * impact > 0)
            rest[here] -= impact
            postings += [(d, impact, np.flatnonzero(here[:, d])) for d in np.flatnonzero(here.any(axis=0))]
        yield postings, np.sqrt((rest ** 2).sum(axis=1))


def search_by_impact(ask: np.ndarray, have: np.ndarray, own: np.ndarray, k: int
                     ) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """(query, rows, scores, levels read): the k best rows of ``have`` for each row of ``ask``.

    ``own`` (vectors x queries) marks the pairs to leave out.  Equal scores keep the order of ``have``.
    """
    index = list(impact_levels(have))
    for start in range(0, len(ask), QUERIES_AT_ONCE):
        some = slice(start, start + QUERIES_AT_ONCE)
        for query, *found in _search_index(index, ask[some], have, own[:, some], k):
            yield start + query, *found


def _search_index(index: list, ask: np.ndarray, have: np.ndarray, own: np.ndarray, k: int
                  ) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    active = np.arange(len(ask))
    scores = np.where(own, -np.inf, 0.0)
    unread, tested = np.count_nonzero(have), np.inf
    for read, (postings, rest) in enumerate(index, 1):
        for dimension, impact, rows in postings:
            scores[rows] += impact * ask[active, dimension]
            unread -= len(rows)
        # A test costs more than a level, so it waits until what is left has shrunk by half.
        if 2 * (rest @ rest) > tested and read < LEVELS:
            continue
        tested = rest @ rest
        slack = np.outer(rest, np.sqrt((ask[active].astype(float) ** 2).sum(axis=1))) * (1 + 1e-9) + 1e-6
        possible = scores + slack >= _kth(scores - slack, k)
        stop = (possible.sum(axis=0) * have.shape[1] <= unread) | (read == LEVELS)
        for column in np.flatnonzero(stop):
            members = np.flatnonzero(possible[:, column])
            members = members[~own[members, active[column]]]
            exact = have[members] @ ask[active[column]]
            best = np.argsort(-exact, kind="stable")[:k]
            yield int(active[column]), members[best], exact[best], read
        active, scores = active[~stop], scores[:, ~stop]
        if not len(active):
            return


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each column, or minus infinity if there are fewer."""
    if len(values) < k:
        return np.full(values.shape[1], -np.inf)
    return np.partition(values, -k, axis=0)[-k]


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Five best matches in the whole embeddings table for every fiftieth vector."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return top_matches(vectors.select("vec_id", whole_components(F.col("embedding")).alias("components")),
                       F.col("vec_id") % 50 == 0)
