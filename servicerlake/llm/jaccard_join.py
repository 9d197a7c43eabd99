"""Near-duplicate documents: a grouped prefix join on word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 75 %.  Ordered by one common order of shingles, two such
sets must share a shingle within their first quarters (their prefixes), so only
documents that meet on a prefix shingle are compared:

1. Documents with the same set size and the same first shingles form one group, which is indexed once.
2. Groups that share a prefix shingle are paired if their sizes and the places of
   that shingle allow the similarity; then they are expanded into members.
3. Pairs of members whose bitmaps rule the similarity out are dropped: each set has a
   parity bitmap that grows with it, and two sets differ in at least as many items as bits.
4. The rest are verified on their whole shingle sets.

Any common order gives the same links; it only decides how many pairs are compared.
A passage that many otherwise different documents quote must not bring them all
together, so rare shingles come first.  Three eighths of all shingles, chosen by
their hash, are counted exactly and lead the order from the rarest to the most
frequent; a prefix needs a quarter, so it leaves out the most quoted ones.  The
other shingles follow by hash.  Those of boilerplate, found by a fixed-size table
of hashed counts, are last: they are not counted, and so never gathered in one task.

Only connected components are wanted, so copies are not compared pair by pair.
The members that meet on a shingle are first compared with one of them; after
that, only members still in different components are compared with each other.
The chosen one has the fewest rarer shingles of its own, so in a cluster of edited
copies it is one of the least edited, to which most others are linked.
No candidate between different components is ever left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servicerlake.llm.graph import connected_components
from servicerlake.llm.sketch import hashed_counts
from servicerlake.llm.text import blocks, shingles
from servicerlake.operators.materialize import materialize
from servicerlake.shipping import ship_package
from servicerlake.sources.tables import read_table

# A shingle is kept as 58 bits of its hash under 5 bits that say how widespread it is.
_HASH_BITS = 58
_WIDESPREAD = 1 << _HASH_BITS
# Shingles below this value lead the common order, by the number of groups that have them.
_COUNTED = 3 << _HASH_BITS - 3
COUNTERS = 1 << 20
FILTER_BITS = 1 << 20
_LEAST_BITMAP = 1024


def _spread(counts: np.ndarray) -> np.ndarray:
    """Per counter, 0 for an ordinary number of shingles, else about the binary logarithm of the excess."""
    usual = counts.mean() + 3 * np.sqrt(counts.mean()) + 8
    return np.where(counts > usual, np.log2(np.maximum(counts - counts.mean(), 1)), 0).clip(0, 31).astype(np.uint8)


def _sets(texts: pa.Array, words: int, spread: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's position and its distinct shingles by value; from ``_COUNTED`` on, that is the common order."""
    for start, block in blocks(texts):
        values, bounds = shingles(block, words)
        order = spread[(values % np.uint64(len(spread))).astype(np.int64)].astype(np.int64) << _HASH_BITS
        values = order | (values >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
        for i in range(len(block)):
            yield start + i, np.unique(values[bounds[i]:bounds[i + 1]])


def _key(items: np.ndarray) -> bytes:
    import hashlib

    return hashlib.blake2b(items.tobytes(), digest_size=16).digest()


def _bitmap(items: np.ndarray) -> np.ndarray:
    """For each of two to four bits per item, whether an odd number of items falls on it, as 64-bit integers."""
    width = max(_LEAST_BITMAP, 2 << len(items).bit_length())
    return np.packbits(np.bincount(items % width, minlength=width).astype(np.uint8) & 1).view(np.int64)


def _folded(bits: str, other: str) -> Column:
    """A bitmap at the width of ``other`` if that is half as wide: the halves laid on each other."""
    half = F.size(other)
    return F.when(F.size(bits) > half, F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half),
                                                  lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(bits))


def _similar(shared, size_a, size_b, percent: int):
    """Whether sets of these sizes with so many shared items reach the similarity."""
    return (100 + percent) * shared >= percent * (size_a + size_b)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 75) -> DataFrame:
    """(id, n_shingles long, component_id) for every row of ``documents``.

    ``component_id`` is the least id that can be reached over links of at least
    ``percent`` Jaccard similarity, the row itself included.  A text with fewer
    than ``words`` words has its whole sequence as its only shingle.  A null or
    blank text has no shingles and is linked with nothing.  Repeated rows are
    returned as often as they occur and are linked like other equal texts.  Null
    ids are kept and never named as a component unless nothing else is in it.
    Further columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, block in blocks(batch.column(0)):
            yield shingles(block, words)[0]

    spread = spark.sparkContext.broadcast(_spread(hashed_counts(texts.select("text"), hashes, COUNTERS)))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, keys, groups, bits, heads, counted = [], [], [], [], [], []
            for _, items in _sets(batch.column(1), words, spread.value):
                n, n_counted = len(items), int(np.searchsorted(items, _COUNTED))
                sizes.append(n), counted.append(n_counted)
                if not n:
                    keys.append(None), groups.append(None), bits.append(None), heads.append(None)
                    continue
                # All that can be in its prefix: the counted shingles and, where they are too few, those that follow.
                head = items[:max(n_counted, n - -(-percent * n // 100) + 1)]
                group = int.from_bytes(_key(np.append(head, n))[:8], "little", signed=True)
                keys.append(_key(items)), groups.append(group), bits.append(_bitmap(items))
                heads.append(None if group in seen else head)
                seen.add(group)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "size": pa.array(sizes, pa.int32()), "key": pa.array(keys, pa.binary()),
                "grp": pa.array(groups, pa.int64()), "bits": pa.array(bits, pa.list_(pa.int64())),
                "head": pa.array(heads, pa.list_(pa.int64())), "n_counted": pa.array(counted, pa.int32())})

    id_type = texts.schema["id"].dataType.simpleString()
    printed = materialize(texts.mapInArrow(prints, f"id {id_type}, size int, key binary, grp long, bits array<long>, "
                                                   "head array<long>, n_counted int")
                          .withColumn("row", F.monotonically_increasing_id()))
    # A node is one distinct set, numbered by one of its rows; exact copies count as one node from here on.
    nodes = printed.where("size > 0").groupBy("key").agg(
        F.min("row").alias("node"), F.min("id").alias("least"), F.first("size").alias("size"),
        F.first("grp").alias("grp"), F.first("bits").alias("bits"))
    nodes = materialize(nodes)

    met = _meetings(printed, nodes, percent)
    links = _verified(_pairs_with_one(met, percent), texts, nodes, words, percent, spread)
    parts = materialize(connected_components(links))
    more = _verified(_pairs_across(met, parts, percent), texts, nodes, words, percent, spread)
    parts = connected_components(links.unionByName(more))

    named = nodes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_key = named.join(least, "component").select("key", "component_id")
    # The many rows without words would meet on one null key; they need no partner.
    with_words = (printed.where("size > 0").join(by_key, "key")
                  .select("id", F.col("size").cast("long").alias("n_shingles"), "component_id"))
    without = printed.where("size = 0").select("id", F.lit(0).cast("long").alias("n_shingles"),
                                               F.col("id").alias("component_id"))
    return with_words.unionByName(without).withColumnRenamed("id", id_column)


def _meetings(printed: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(token, node, size, rest): the members of groups that share a prefix shingle with another member.

    ``rest`` is how many items the set has from that shingle on.  A widespread
    shingle is dealt to many tasks; it is kept without looking for a second group.
    """
    counted = F.col("token") < _COUNTED
    # The place of a counted shingle follows from the counts; until then, ``place`` is how many of them the set has.
    index = (printed.where("head is not null").select("grp", "n_counted", F.posexplode("head").alias("place", "token"))
             .select("token", "grp", F.when(counted, F.col("n_counted")).otherwise(F.col("place")).alias("place")))
    salt = F.when(F.col("token") >= _WIDESPREAD, F.pmod(F.hash("grp"), F.lit(64))).otherwise(0)
    same = Window.partitionBy("token", "salt")
    shared = (index.withColumn("salt", salt).withColumn("low", F.min("grp").over(same)).withColumn("high", F.max("grp").over(same))
              .withColumn("n", F.when(counted, F.count("*").over(same)))
              .where((F.col("low") < F.col("high")) | (F.col("token") >= _WIDESPREAD))
              .select("token", "grp", "place", "n").repartition("grp")
              .groupBy("grp", "token").agg(F.first("place").alias("place"), F.first("n").alias("n")))
    members = nodes.select("grp", "node", "size")
    # Counted shingles that no other group has come first, then the shared ones by their number of groups.
    own = Window.partitionBy("grp", "node")
    rank = F.row_number().over(own.orderBy(F.col("n").asc_nulls_last(), "token")) - 1
    place = F.when(counted, F.col("place") - F.count("n").over(own) + rank).otherwise(F.col("place"))
    shared = (shared.join(members, "grp").withColumn("rest", F.col("size") - place)
              .where(100 * F.col("rest") >= percent * F.col("size")).select("token", "node", "size", "rest"))
    # Different sets can have one size and the same first shingles; they meet on the group itself.
    crowded = nodes.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1").select("grp")
    within = members.join(crowded, "grp").select(F.col("grp").alias("token"), "node", "size", F.col("size").alias("rest"))
    met = materialize(shared.unionByName(within))
    # The shingles of one passage have the same members, and so may a group.  The token with the most left of their sets,
    # which is the group itself or the first of the shingles in the common order, finds every pair.
    lists = met.groupBy("token").agg(F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"),
                                     F.count("*").alias("n"), F.sum("rest").alias("left"))
    first = lists.groupBy("x", "y", "n").agg(F.max(F.struct("left", "token")).alias("best")).select("best.token")
    return materialize(met.join(first, "token", "left_semi"))


def _possible(percent: int):
    """The sizes, and what is left of both sets from the shared shingle on, allow the similarity."""
    needed = percent * (F.col("size") + F.col("other_size"))
    return (((100 + percent) * F.least("size", "other_size", "rest", "other_rest") >= needed)
            & (F.col("node") != F.col("other")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _pivots(met: DataFrame) -> DataFrame:
    """One member for each shingle: the one with the fewest rarer shingles, then by node."""
    best = F.min(F.struct((F.col("size") - F.col("rest")).alias("place"), "node", "size", "rest")).alias("p")
    return met.groupBy("token").agg(best).select(
        "token", F.col("p.node").alias("other"), F.col("p.size").alias("other_size"), F.col("p.rest").alias("other_rest"))


def _pairs_with_one(met: DataFrame, percent: int) -> DataFrame:
    """Every member paired with the one chosen for its shingle."""
    return _ordered(met.join(_pivots(met), "token").where(_possible(percent)))


def _pairs_across(met: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """All possible pairs of members that share a shingle and lie in different components.

    One of two such members is outside the component of the shingle's chosen
    member, so only those outsiders are joined with the shingle's members.  Where
    two sets also have the same shingle before this one, they have met there.
    """
    in_order = Window.partitionBy("node").orderBy(F.col("rest").desc(), "token")
    placed = (met.withColumn("before", F.lag("token").over(in_order)).join(parts, "node", "left")
              .withColumn("part", F.coalesce("component", "node")).drop("component"))
    placed = materialize(placed)
    main = placed.join(_pivots(met).select("token", F.col("other").alias("node")), ["token", "node"]).select(
        "token", F.col("part").alias("main")).distinct()
    outside = placed.join(main, "token").where("part <> main").select(
        "token", F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("rest").alias("other_rest"),
        F.col("part").alias("other_part"), F.col("before").alias("other_before"), "main")
    once = (F.col("part") == F.col("main")) | (F.col("node") < F.col("other"))
    first = F.coalesce(F.col("before") != F.col("other_before"), F.lit(True))
    return _ordered(placed.join(outside, "token").where((F.col("part") != F.col("other_part")) & once & first & _possible(percent)))


def _items_of(texts: DataFrame, wanted: DataFrame, nodes: DataFrame, words: int, spread) -> DataFrame:
    """(node, items): the whole shingle sets of the wanted nodes, hashed again from the texts.

    A fixed-size filter of the wanted keys keeps most other texts from leaving
    their task; the join that follows is exact.
    """
    keys = materialize(wanted.join(nodes, "node").select("node", "key"))

    def heads(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.array([int.from_bytes(k[:8], "little") for k in batch.column(0).to_pylist()], np.uint64)

    marked = texts.sparkSession.sparkContext.broadcast(hashed_counts(keys.select("key"), heads, FILTER_BITS) > 0)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            found: dict[bytes, np.ndarray] = {}
            for _, items in _sets(batch.column(0), words, spread.value):
                if len(items) and marked.value[int.from_bytes((key := _key(items))[:8], "little") % FILTER_BITS] and key not in seen:
                    seen.add(key)
                    found[key] = items
            yield pa.RecordBatch.from_pydict({"key": pa.array(list(found), pa.binary()),
                                              "items": pa.array(list(found.values()), pa.list_(pa.int64()))})

    found = texts.select("text").mapInArrow(sets, "key binary, items array<long>")
    return materialize(found.join(keys, "key").select("node", "items").dropDuplicates(["node"]))


def _verified(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, words: int, percent: int, spread) -> DataFrame:
    """The pairs whose whole sets reach the similarity; pairs that their bitmaps rule out are not looked up."""
    ends = nodes.select("node", "size", "bits")
    both = (pairs.join(ends.withColumnsRenamed({"node": "a", "size": "size_a", "bits": "bits_a"}), "a")
            .join(ends.withColumnsRenamed({"node": "b", "size": "size_b", "bits": "bits_b"}), "b"))
    both = both.select("a", "b", "size_a", "size_b", _folded("bits_a", "bits_b").alias("bits_a"),
                       _folded("bits_b", "bits_a").alias("bits_b"))
    differing = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    total = F.col("size_a") + F.col("size_b")
    open_pairs = materialize(both.where(_similar((total - differing) / 2, F.col("size_a"), F.col("size_b"), percent))
                             .select("a", "b"))
    wanted = open_pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    items = _items_of(texts, wanted, nodes, words, spread)
    found = (open_pairs.join(items.withColumnsRenamed({"node": "a", "items": "of_a"}), "a")
             .join(items.withColumnsRenamed({"node": "b", "items": "of_b"}), "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return materialize(found.where(_similar(shared, F.size("of_a"), F.size("of_b"), percent)).select("a", "b"))


def without_near_duplicates(documents: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """One row of each group of near duplicates, the first in the table, with all its columns.

    Rows without words are all kept.  ``documents`` must be a stored table, so that
    its rows have the same order each time they are read.
    """
    numbered = documents.withColumn("_row", F.monotonically_increasing_id())
    groups = near_duplicates(numbered, "_row", text_column, **options)
    later = materialize(groups.where("_row <> component_id").select("_row"))
    return numbered.join(later, "_row", "left_anti").select(*documents.columns)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of shingles and the least document id it is linked to, directly or not."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
