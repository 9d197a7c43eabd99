"""Approximate nearest neighbours by a hierarchical navigable small-world graph per shard.

Different vectors are dealt to shards by hash.  Each shard builds a graph of its own:
layer 0 links all its vectors, every further layer a sixteenth of those below, and a
search walks from the top layer down, always on to the neighbours of the nearest vectors
met so far.  The links are flat arrays of places, a fixed number per vector.  Every query
searches every shard, and the shards' results are merged per query.

The measure is the inner product.  Inside a graph, each vector gets one more coordinate
that makes all of them equally long, and queries a zero: the largest inner product is then
the nearest vector, without changing any product.  Final scores are computed in double
precision on the original vectors.

A task holds one shard, whose size is a parameter, and reads its queries one batch after
the other.  A vector that very many rows share is one vector of the graph, with as many of
its least ids as a result can hold.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.session import scratch_path
from servicerlake.shipping import ship_package
from servicerlake.sources.tables import read_table

# Links of a vector in an upper layer; layer 0 has twice as many.
LINKS = 16
# How many of the nearest vectors met a search keeps, for building the graph and for queries.
BUILD_WIDTH, SEARCH_WIDTH = 64, 192
SHARD_ROWS = 16_384
_BATCH = 256
# Vectors whose neighbours are looked at together in one step of a search.
_STEP = 4


class Graph:
    """The layered graph over the rows of an array; ``links[layer]`` holds the places of all neighbours, -1 for none."""

    def __init__(self, vectors: np.ndarray) -> None:
        lengths = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        self.vectors = np.column_stack((vectors, np.sqrt(lengths.max() - lengths))).astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > LINKS:
            sizes.append(-(-sizes[-1] // LINKS))
        self.widths = [2 * LINKS] + [LINKS] * (len(sizes) - 1)
        self.links = [np.full(size * width, -1, np.int32) for size, width in zip(sizes, self.widths, strict=True)]
        # The first rows are those of the upper layers, so a layer is a prefix of the rows.
        done = 1
        while done < len(vectors):
            top = max(layer for layer, size in enumerate(sizes) if size > done)
            end = min(2 * done, done + _BATCH, sizes[top])
            self._insert(np.arange(done, end), top)
            done = end

    def _neighbours(self, layer: int, places: np.ndarray) -> np.ndarray:
        width = self.widths[layer]
        return self.links[layer].reshape(-1, width)[places]

    def _walk(self, queries: np.ndarray, layer: int, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest places that a walk from ``entries`` meets in a layer, nearest first, and their products."""
        n = len(queries)
        met = np.zeros((n, len(self.links[layer]) // self.widths[layer]), bool)
        rows = np.arange(n)[:, None]
        met[np.broadcast_to(rows, entries.shape)[entries >= 0], entries[entries >= 0]] = True
        places = np.full((n, max(width, entries.shape[1])), -1, np.int64)
        places[:, :entries.shape[1]] = entries
        near = np.full(places.shape, -np.inf, np.float32)
        near[:, :entries.shape[1]] = np.where(entries >= 0, np.einsum("qed,qd->qe", self.vectors[entries], queries), -np.inf)
        fresh = places >= 0
        while True:
            going = np.flatnonzero(fresh.any(axis=1))
            if not len(going):
                break
            open_near = np.where(fresh[going], near[going], -np.inf)
            step = min(_STEP, open_near.shape[1])
            chosen = np.argpartition(-open_near, step - 1, axis=1)[:, :step]
            valid = np.take_along_axis(fresh[going], chosen, 1)
            fresh[going[:, None], chosen] = False
            around = self._neighbours(layer, np.take_along_axis(places[going], chosen, 1))
            around = np.where(valid[:, :, None], around, -1).reshape(len(going), -1)
            around = np.sort(around, axis=1)
            new = (around >= 0) & ~met[going[:, None], around]
            new[:, 1:] &= around[:, 1:] != around[:, :-1]
            at, column = np.nonzero(new)
            found = around[at, column]
            met[going[at], found] = True
            products = np.full(around.shape, -np.inf, np.float32)
            products[at, column] = np.einsum("ij,ij->i", self.vectors[found], queries[going[at]])
            all_near = np.concatenate((near[going], products), axis=1)
            kept = np.argpartition(-all_near, places.shape[1] - 1, axis=1)[:, :places.shape[1]]
            near[going] = np.take_along_axis(all_near, kept, 1)
            places[going] = np.take_along_axis(np.concatenate((places[going], around), axis=1), kept, 1)
            fresh[going] = np.take_along_axis(np.concatenate((fresh[going], new), axis=1), kept, 1)
        order = np.argsort(-near, axis=1, kind="stable")[:, :width]
        near = np.take_along_axis(near, order, 1)
        return np.where(np.isfinite(near), np.take_along_axis(places, order, 1), -1), near

    def _spread(self, own: np.ndarray, places: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` of the places (nearest first) for each vector, those first that no chosen one is nearer to."""
        between = np.matmul(self.vectors[places], self.vectors[places].transpose(0, 2, 1))
        chosen = np.zeros(places.shape, bool)
        for k in range(places.shape[1]):
            hidden = (chosen & (between[:, k] > near[:, k:k + 1])).any(axis=1)
            chosen[:, k] = ~hidden & (places[:, k] >= 0) & (places[:, k] != own) & (chosen.sum(axis=1) < width)
        usable = (places >= 0) & (places != own[:, None])
        order = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :width]
        out = np.where(np.take_along_axis(usable, order, 1), np.take_along_axis(places, order, 1), -1)
        return np.pad(out, ((0, 0), (0, width - out.shape[1])), constant_values=-1)

    def _insert(self, new: np.ndarray, top: int) -> None:
        """Link new rows, which belong to the layers up to ``top``, with the rows before them and with each other."""
        queries, entries = self.vectors[new], np.zeros((len(new), 1), np.int64)
        for layer in range(len(self.links) - 1, top, -1):
            entries, _ = self._walk(queries, layer, entries, 1)
        among = queries @ queries.T
        np.fill_diagonal(among, -np.inf)
        for layer in range(top, -1, -1):
            places, near = self._walk(queries, layer, entries, BUILD_WIDTH)
            entries = places[:, :1]
            places = np.concatenate((places, np.broadcast_to(new, among.shape)), axis=1)
            near = np.concatenate((near, among), axis=1)
            order = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_WIDTH]
            places, near = np.take_along_axis(places, order, 1), np.take_along_axis(near, order, 1)
            chosen = self._spread(new, places, near, LINKS)
            width = self.widths[layer]
            table = self.links[layer].reshape(-1, width)
            table[new, :LINKS] = chosen
            self._link_back(table, np.repeat(new, LINKS), chosen.ravel(), width)

    def _link_back(self, table: np.ndarray, new: np.ndarray, linked: np.ndarray, width: int) -> None:
        """Link the chosen neighbours back; one with too many links keeps a spread of its nearest."""
        kept = linked >= 0
        order = np.argsort(linked[kept], kind="stable")
        targets, sources = linked[kept][order], new[kept][order]
        starts = np.flatnonzero(np.diff(targets, prepend=-1))
        counts = np.diff(np.append(starts, len(targets)))
        for some in np.array_split(np.argsort(counts, kind="stable"), max(1, len(starts) // _BATCH)):
            if not len(some):
                continue
            own = targets[starts[some]]
            extra = starts[some][:, None] + np.arange(counts[some].max())
            within = np.arange(counts[some].max()) < counts[some][:, None]
            places = np.concatenate((table[own], np.where(within, sources[np.minimum(extra, len(sources) - 1)], -1)), axis=1)
            # Two rows may have chosen each other.
            places = np.sort(places, axis=1)
            places[:, 1:][places[:, 1:] == places[:, :-1]] = -1
            near = np.where(places >= 0, np.einsum("qed,qd->qe", self.vectors[places], self.vectors[own]), -np.inf)
            nearest = np.argsort(-near, axis=1, kind="stable")[:, :2 * width]
            places, near = np.take_along_axis(places, nearest, 1), np.take_along_axis(near, nearest, 1)
            full = (places >= 0).sum(axis=1) > width
            table[own[~full]] = places[~full, :width]
            if full.any():
                table[own[full]] = self._spread(own[full], places[full], near[full], width)

    def search(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """The places of up to ``width`` vectors with large inner products for each query, -1 for none."""
        queries = np.column_stack((queries, np.zeros(len(queries)))).astype(np.float32)
        entries = np.zeros((len(queries), 1), np.int64)
        for layer in range(len(self.links) - 1, 0, -1):
            entries, _ = self._walk(queries, layer, entries, _STEP)
        return self._walk(queries, 0, entries, width)[0]


class _Shard:
    """The graphs of one shard (one per length of vectors) with the ids of their rows."""

    def __init__(self, vectors: list[np.ndarray], ids: list[list]) -> None:
        by_length: dict[int, list[int]] = {}
        for k, vector in enumerate(vectors):
            by_length.setdefault(len(vector), []).append(k)
        self.parts = {}
        for length, rows in by_length.items():
            table = np.stack([vectors[k] for k in rows])
            counts = np.array([len(ids[k]) for k in rows])
            self.parts[length] = Graph(table), table, np.array([i for k in rows for i in ids[k]], np.int64), counts, np.cumsum(counts) - counts

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, id, score) of the ``k`` nearest rows of each query, without those that have its own id."""
        if queries.shape[1] not in self.parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        graph, table, ids, counts, starts = self.parts[queries.shape[1]]
        places = graph.search(queries, max(SEARCH_WIDTH, k + 1))
        row, column = np.nonzero(places >= 0)
        found = places[row, column]
        scores = np.einsum("ij,ij->i", table[found].astype(np.float64), queries[row].astype(np.float64))
        taken = np.repeat(np.arange(len(found)), counts[found])
        shift = np.arange(len(taken)) - np.repeat(np.cumsum(counts[found]) - counts[found], counts[found])
        row, scores, found = row[taken], scores[taken], ids[starts[found][taken] + shift]
        other = found != own[row]
        row, scores, found = row[other], scores[other], found[other]
        order = np.lexsort((found, -scores, row))
        row, scores, found = row[order], scores[order], found[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[first], found[first], scores[first]


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, infinite or undefined component, and one that is not 0."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank int, id, score double): about the ``k`` rows with the largest inner products for each query.

    Both tables have a long ``id_column`` and an array ``vector_column``; other columns are
    ignored.  A query does not find rows with its own id.  Equal scores are ordered by id, and
    a query with fewer than ``k`` other rows finds all of them.  Null, empty and zero vectors and those with
    a null, infinite or undefined component take no part, nor do rows with a null id; vectors
    of different lengths do not find each other.  Rows that repeat an id and its vector count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    pick = lambda rows: rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(
        F.col("id").isNotNull() & _usable(F.col("vector")))
    # A result holds k rows at most, and the query's own is left out.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    different = pick(vectors).withColumn("place", place).where(F.col("place") <= k + 1).groupBy("vector").agg(F.collect_set("id").alias("ids"))
    path = scratch_path(spark, f"vectors-{uuid.uuid4().hex}")
    different.write.parquet(path)
    stored = spark.read.parquet(path)
    shards = max(1, -(-stored.count() // shard_rows))
    mixed = F.xxhash64("vector")
    index = stored.select(F.pmod(mixed, F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("pass"), mixed.alias("mixed"),
                          F.lit(None).cast("long").alias("id"), "vector", "ids")
    asked = pick(queries).distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("pass"), F.xxhash64("id", "vector").alias("mixed"),
        "id", "vector", F.lit(None).cast("array<long>").alias("ids"))
    # A fixed number of partitions keeps small shards apart, whose work is far larger than their bytes.
    dealt = index.unionByName(asked).repartition(4 * shards, "shard").sortWithinPartitions("shard", "pass", "mixed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        ids: list[list] = []
        shard, number = None, None
        for batch in batches:
            lists, flat = batch.column(4), batch.column(4).flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lists.value_lengths().to_numpy())
            rows = np.split(flat, ends[:-1])
            kinds, numbers = batch.column(1).to_numpy(), batch.column(0).to_numpy()
            own = batch.column(3).fill_null(0).to_numpy()
            # Runs of rows of one shard and pass.
            cuts = np.flatnonzero((np.diff(kinds) != 0) | (np.diff(numbers) != 0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(kinds)], strict=True):
                if kinds[a] == 0:
                    if number != numbers[a]:
                        held, ids, shard, number = [], [], None, numbers[a]
                    held += [np.array(row) for row in rows[a:b]]
                    ids += batch.column(5).slice(a, b - a).to_pylist()
                    continue
                if number != numbers[a]:
                    continue  # no vector was dealt to this shard
                if shard is None:
                    shard, held, ids = _Shard(held, ids), [], []
                lengths = np.array([len(row) for row in rows[a:b]])
                for length in np.unique(lengths):
                    alike = a + np.flatnonzero(lengths == length)
                    for some in np.array_split(alike, -(-len(alike) // _BATCH)):
                        row, found, scores = shard.nearest(np.stack([rows[i] for i in some]), own[some], k)
                        yield pa.RecordBatch.from_arrays([pa.array(batch.column(2).to_numpy()[some][row]), pa.array(own[some][row]),
                                                          pa.array(found), pa.array(scores)], names=["query", "query_id", "id", "score"])

    found = dealt.mapInArrow(run, "query long, query_id long, id long, score double")
    best = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))
