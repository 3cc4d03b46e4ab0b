"""Exact top-k inner products over length-sorted, rotated vectors.

All vectors are rotated onto the singular directions of the candidates, so that
the first coordinates carry most of every product, and packed into blocks by
descending length.  A first pass over the longest candidates gives each query a
score that its k-th best cannot fall below.  In the second pass a block ends
early where length alone rules out the rest, and a candidate is scored in full
only if its partial sum plus the Cauchy-Schwarz bound of the two residuals
reaches that score.  Bounds are rounded outwards and full scores are exact
integers, so nothing is approximate.

Vectors too large for exact products in doubles take a path of their own: there
doubles only rule candidates out, and Python's integers score the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barsignals.llm.common import materialise, read_table

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
HEAD_COORDINATES = 16
CHUNK = 512
# Above this share of candidates left, one matrix product is cheaper than scoring them one by one.
DENSE_SHARE = 0.02

# A double holds every whole number up to 2**53.  With components up to PLAIN_REACH / sqrt(width), no product
# of two vectors, however wide they are, adds up to more than half of that.
PLAIN_REACH = float(1 << 26)
# Wide vectors are stored in units of 2**WIDE_SHIFT, so that no finite component overflows.
WIDE_SHIFT = 64

BLOCK = "block long, ids binary, vectors binary, longest double"


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """``(vec_id, vector, wide)`` with every component as ``floor(scale * x)``.

    Rows whose vector is null, empty or has a null or non-finite component are
    left out.  ``wide`` vectors have a component too large for exact
    products in doubles; theirs are in units of ``2**WIDE_SHIFT``, which loses no bit.
    """
    unit = 2.0 ** -WIDE_SHIFT
    raw = F.col(embedding).cast("array<double>")
    usable = (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), raw.alias("raw"))
              .where(F.col("vec_id").isNotNull() & (F.size("raw") > 0)
                     & F.forall("raw", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))))
    limit = F.floor(PLAIN_REACH / F.sqrt(F.size("raw")))
    wide = F.exists("raw", lambda v: (v * float(scale) >= limit + 1) | (v * float(scale) < -limit))
    plain = F.transform("raw", lambda v: F.floor(v * float(scale)).cast("double"))
    # From 2**52 on every double is whole.
    large = F.transform("raw", lambda v: F.when(F.abs(v * float(scale)) < 2.0 ** 52, F.floor(v * float(scale)) * unit)
                        .otherwise(v * (scale * unit)))
    return (usable.withColumn("wide", wide)
            .select("vec_id", F.when(F.col("wide"), large).otherwise(plain).alias("vector"), "wide"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones count as filled up with zeros."""
    width = max(map(len, vectors))
    if all(len(v) == width for v in vectors):
        return np.array(vectors.tolist(), dtype=np.float64)
    return np.array([np.pad(np.asarray(v, dtype=np.float64), (0, width - len(v))) for v in vectors])


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular directions of all vectors, strongest first.

    Every task adds up one width-by-width product matrix; their sum is all that
    the driver sees.
    """
    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            if len(frame):
                m = _matrix(frame["vector"])
                total[:m.shape[1], :m.shape[1]] += m.T @ m
        yield pd.DataFrame({"at": np.arange(width * width), "value": total.ravel()})

    summed = (vectors.select("vector").mapInPandas(products, "at int, value double")
              .groupBy("at").agg(F.sum("value").alias("value")).toPandas())
    gram = np.zeros(width * width)
    gram[summed["at"]] = summed["value"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors packed into blocks by descending length, ties by id."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), rows):
                part = frame.iloc[at:at + rows]
                m = _matrix(part["vector"])
                yield pd.DataFrame({"block": [int(part["vec_id"].iloc[0])],
                                    "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                                    "vectors": [m.astype(np.int32).tobytes()], "longest": [part["length"].iloc[0]]})

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    return (vectors.withColumn("length", length)
            .repartitionByRange(F.desc("length"), F.col("vec_id"))
            .sortWithinPartitions(F.desc("length"), F.col("vec_id"))
            .mapInPandas(pack, BLOCK))


def _unpack(block, side: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(getattr(block, f"{side}ids"), np.int64)
    own = np.frombuffer(getattr(block, f"{side}vectors"), np.int32).reshape(len(ids), -1)
    return ids, np.pad(own, ((0, 0), (0, width - own.shape[1]))).astype(np.float64)


def _pair_scores(pair, directions: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Query ids, candidate ids and exact scores of one pair of blocks that reach the floors."""
    width, h = len(directions), min(HEAD_COORDINATES, len(directions))
    (ids, own), (query_ids, queries) = _unpack(pair, "", width), _unpack(pair, "query_", width)
    turned, query_turned = own @ directions, queries @ directions
    lengths, query_lengths = np.linalg.norm(own, axis=1), np.linalg.norm(queries, axis=1)
    rest, query_rest = np.linalg.norm(turned[:, h:], axis=1), np.linalg.norm(query_turned[:, h:], axis=1)
    slack = 1e-9 * (1 + lengths.max() * query_lengths.max())
    at_query, at_own, reached = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    active = np.arange(len(queries))
    for at in range(0, len(own), CHUNK):
        # Lengths only fall from here on, so a query that is out stays out.
        active = active[query_lengths[active] * lengths[at] + slack >= floors[active]]
        if not len(active):
            break
        part = slice(at, at + CHUNK)
        bound = query_turned[active, :h] @ turned[part, :h].T + np.outer(query_rest[active], rest[part]) + slack
        left = bound >= floors[active, None]
        # Sums of whole numbers are exact in any order.
        if np.count_nonzero(left) > DENSE_SHARE * left.size:
            products = queries[active] @ own[part].T
            q, c = np.nonzero(left & (products >= floors[active, None]))
            scores = products[q, c]
        else:
            q, c = np.nonzero(left)
            scores = np.einsum("ij,ij->i", queries[active[q]], own[c + at])
        keep = (scores >= floors[active[q]]) & (query_ids[active[q]] != ids[c + at])
        at_query.append(active[q[keep]])
        at_own.append(c[keep] + at)
        reached.append(scores[keep])
    q, c, scores = np.concatenate(at_query), np.concatenate(at_own), np.concatenate(reached)
    order = np.lexsort((ids[c], -scores, q))
    return q[order], query_ids[q[order]], ids[c[order]], scores[order]


def _first_floors(pairs: DataFrame, directions: np.ndarray, k: int) -> DataFrame:
    """Query blocks with each query's k-th best score in the block it is paired with."""
    def floors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples(index=False):
                (ids, own), (query_ids, queries) = (_unpack(pair, side, len(directions)) for side in ("", "query_"))
                scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ own.T)
                floor = np.partition(scores, -k, axis=1)[:, -k] if k <= len(ids) else np.full(len(queries), -np.inf)
                yield pd.DataFrame({"query_ids": [pair.query_ids], "query_vectors": [pair.query_vectors],
                                    "query_floors": [floor.tobytes()]})

    return pairs.mapInPandas(floors, "query_ids binary, query_vectors binary, query_floors binary")


def _search(pairs: DataFrame, directions: np.ndarray, k: int) -> DataFrame:
    """The k best of every query within each pair of blocks."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples(index=False):
                q, query_ids, ids, scores = _pair_scores(pair, directions, np.frombuffer(pair.query_floors))
                best = np.arange(len(q)) - np.searchsorted(q, q) < k
                yield pd.DataFrame({"query_id": query_ids[best], "vec_id": ids[best],
                                    "score": scores[best].astype(np.int64)})

    return pairs.mapInPandas(search, "query_id long, vec_id long, score long")


def _wide_blocks(vectors: DataFrame, rows: int, side: str = "") -> DataFrame:
    """Vectors of either kind packed into blocks, all in units of ``2**WIDE_SHIFT``."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), rows):
                part = frame.iloc[at:at + rows]
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                                    "vectors": [_matrix(part["vector"]).tobytes()]})

    same_unit = F.when(F.col("wide"), F.col("vector")).otherwise(F.transform("vector", lambda v: v * 2.0 ** -WIDE_SHIFT))
    return (vectors.select("vec_id", same_unit.alias("vector"))
            .mapInPandas(pack, "ids binary, vectors binary")
            .select(F.col("ids").alias(f"{side}ids"), F.col("vectors").alias(f"{side}vectors")))


def _integers(vector: np.ndarray) -> list[int]:
    """The components in units of one."""
    return [(n << WIDE_SHIFT) // d for n, d in map(float.as_integer_ratio, vector.tolist())]


def _wide_best(pair, k: int) -> Iterator[tuple[int, int, str]]:
    """Query id, candidate id and score in digits for the k best of every query in one pair of blocks."""
    ids, query_ids = np.frombuffer(pair.ids, np.int64), np.frombuffer(pair.query_ids, np.int64)
    own = np.frombuffer(pair.vectors).reshape(len(ids), -1)
    queries = np.frombuffer(pair.query_vectors).reshape(len(query_ids), -1)
    # Components that only one side has count as products with zero.
    width = min(own.shape[1], queries.shape[1])
    own, queries = own[:, :width], queries[:, :width]
    # Each vector is brought below one by a power of two.  That of the query is the same for all its candidates.
    powers, query_powers = (np.frexp(np.abs(m).max(axis=1))[1] for m in (own, queries))
    factors = np.ldexp(1.0, powers - powers.max())
    near = np.ldexp(queries, -query_powers[:, None]) @ np.ldexp(own, -powers[:, None]).T * factors
    slack = (width + 2) ** 2 * 2.0 ** -52 * factors + 1e-300
    other = query_ids[:, None] != ids
    least = np.where(other, near - slack, -np.inf)
    floors = np.partition(least, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(queries), -np.inf)
    at_query, at_own = np.nonzero(other & (near + slack >= floors[:, None]))
    # Equal candidates are multiplied once.
    _, first, kind = np.unique(own, axis=0, return_index=True, return_inverse=True)
    whole = {c: _integers(own[c]) for c in np.unique(first[kind.ravel()[at_own]]).tolist()}
    starts = np.searchsorted(at_query, np.arange(len(queries) + 1))
    for q, (start, end) in enumerate(zip(starts[:-1], starts[1:])):
        candidates = at_own[start:end]
        query, kinds = _integers(queries[q]), first[kind.ravel()[candidates]].tolist()
        scores = {c: sum(map(mul, query, whole[c])) for c in set(kinds)}
        best = sorted((-scores[c], i) for c, i in zip(kinds, ids[candidates].tolist()))[:k]
        yield from ((int(query_ids[q]), i, str(-score)) for score, i in best)


def _wide_search(usable: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k best of every query within each pair of blocks, for all pairs with a wide vector."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples(index=False):
                yield pd.DataFrame(_wide_best(pair, k), columns=["query_id", "vec_id", "digits"])

    wide, queries = F.col("wide"), usable.where(is_query)
    pairs = (_wide_blocks(queries.where(wide), QUERY_ROWS, "query_").crossJoin(_wide_blocks(usable, BLOCK_ROWS))
             .unionByName(_wide_blocks(queries.where(~wide), QUERY_ROWS, "query_")
                          .crossJoin(_wide_blocks(usable.where(wide), BLOCK_ROWS))))
    return pairs.mapInPandas(search, "query_id long, vec_id long, digits string")


def _ranked(found: DataFrame, k: int, *by: Column) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(*by, F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _by_digits() -> list[Column]:
    """Descending order of whole numbers of any length, written in digits."""
    digits, below = F.col("digits"), F.col("digits").startswith("-")
    return [F.desc(F.when(below, -F.length(digits)).otherwise(F.length(digits))),
            F.desc(F.when(~below, digits)), F.asc(F.when(below, digits))]


def _plain_search(usable: DataFrame, is_query: Column, k: int, width: int) -> DataFrame:
    """The k best of every query within each pair of blocks, for vectors that are not wide."""
    directions = rotation(usable, width)
    candidates = materialise(_blocks(usable, BLOCK_ROWS))
    queries = _blocks(usable.where(is_query), QUERY_ROWS).select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    # The block of the longest vectors sets the scores to beat.
    longest = candidates.orderBy(F.desc("longest"), "block").limit(1)
    queries = materialise(_first_floors(queries.crossJoin(longest), directions, k))
    return _search(queries.crossJoin(candidates), directions, k)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score, digits)``: each query's k highest products.

    Queries are the rows for which ``is_query`` (an expression over vec_id)
    holds; candidates are all rows but those with the query's own id.  Ties go to
    the smaller id, and rows with the same id and vector count once.  Queries
    with fewer than k candidates return them all; an empty table gives no rows.
    ``digits`` is the score as text; ``score`` is null where 64 bits cannot hold
    it, which changes no rank.
    """
    usable = materialise(whole_vectors(vectors, vec_id, embedding, scale).distinct())
    plain = usable.where(~F.col("wide")).drop("wide")
    width, any_wide = usable.agg(F.max(F.when(~F.col("wide"), F.size("vector"))), F.max("wide")).first()
    columns = ["query_id", "rank", "vec_id", "score", "digits"]
    if width is None:
        found = plain.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0).cast("long").alias("score"))
    else:
        found = _plain_search(plain, is_query, k, width)
    if not any_wide:
        return _ranked(found, k, F.desc("score")).withColumn("digits", F.col("score").cast("string")).select(columns)
    found = (found.select("query_id", "vec_id", F.col("score").cast("string").alias("digits"))
             .unionByName(_wide_search(usable, is_query, k)))
    return _ranked(found, k, *_by_digits()).withColumn("score", F.expr("try_cast(digits as bigint)")).select(columns)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return exact_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0).drop("digits")
