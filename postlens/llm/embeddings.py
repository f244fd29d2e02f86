"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms, and hashed
to the axis it then lies closest to.  A key joins several such hashes; each
vector also goes to the keys next to its own (multiprobe), with one hash
swapped for its second-closest axis.  Vectors that share a key are candidates,
and every candidate pair is checked by its cosine in double precision.

A large group of candidates gets a centre.  Any two vectors within half the
widest linked angle of it link, so these are counted and not compared: only
those further out are compared with the rest, which keeps the work on a family
of close copies in proportion to its size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import components, groups
from postlens.llm.words import mix

TABLES = 12
HASHES = 3


def near_duplicates(vectors: DataFrame, cosine: float = 0.93, tables: int = TABLES, hashes: int = HASHES,
                    id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label") -> DataFrame:
    """``id_column``, n_links, component_id and kept for each row of ``vectors``.

    Vectors link when their labels are equal and their cosine is at least
    ``cosine``.  n_links counts the other rows linked directly; component_id is
    the smallest id that links reach, the row's own included; kept marks the
    row with that id.  A row links with nothing, and is its own component, when
    its label or id is null or its vector is null, empty, zero or holds a null
    or non-finite value.  Vectors of different lengths don't link.  Equal
    vectors are compared as one, whatever their number.
    """
    sound = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
             & F.exists("vector", lambda x: x != 0))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector")).withColumn("sound", F.coalesce(sound, F.lit(False)))
    points = (rows.where("sound").groupBy("label", "vector")
              .agg(F.min("id").alias("item"), F.count("*").alias("copies"))
              .withColumn("part", F.xxhash64("label"))).checkpoint()

    keys = points.select("part", "item", "vector").mapInArrow(
        lambda batches: _key_rows(batches, tables, hashes), "key long, item long")
    members = groups.led_groups(keys).checkpoint()
    near = _near_centres(members, points, cosine).checkpoint()
    tied = (near.groupBy("cell").agg(F.min("item").alias("lowest"), F.sum("copies").alias("total"))
            .join(near, "cell").select(F.col("item").alias("a"), F.col("lowest").alias("b"),
                                       (F.col("total") - F.col("copies")).alias("links")))
    shared = members.groupBy("item").agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
    pairs = (groups.untied_blocks(members.join(near.select("item", "cell"), "item", "left")).join(shared, "item")
             .join(points.select("item", "part", "vector", "copies"), "item"))
    links = pairs.groupBy("leader", "low", "high").applyInArrow(
        lambda table: _compare(table, cosine), "a long, b long, links long").unionByName(tied).checkpoint()
    linked = links.groupBy("a").agg(F.sum("links").alias("links"))
    found = (points.select("label", "vector", "item", "copies")
             .join(linked, F.col("item") == F.col("a"), "left")
             .join(components.connected(links.select("a", "b")), F.col("item") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "item").alias("component_id")))
    plain = rows.where("not sound").select("id", F.lit(0).cast("long").alias("n_links"),
                                           F.col("id").alias("component_id"))
    return (rows.where("sound").join(found, ["label", "vector"]).select("id", "n_links", "component_id")
            .unionByName(plain)
            .select(F.col("id").alias(id_column), "n_links", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _near_centres(members: DataFrame, points: DataFrame, cosine: float) -> DataFrame:
    """``item``, ``cell`` and ``copies`` of the vectors so close to the centre of their cell that all of them link.

    A cell holds the vectors of one label and length whose largest group is the
    same one.  Groups of a single block have none.  The centre is the mean of
    about a block of the cell's vectors; any other would only tie fewer.
    """
    sizes = members.groupBy("leader").agg(F.count("*").alias("n")).where(F.col("n") > groups.BLOCK)
    homes = members.join(sizes, "leader").groupBy("item").agg(F.max(F.struct("n", "leader")).alias("home"))
    placed = homes.join(points, "item").select(
        "item", "copies", "vector", F.xxhash64("home.leader", "part", F.size("vector")).alias("cell"))
    shares = placed.groupBy("cell").agg(F.ceil(F.count("*") / groups.BLOCK).alias("share"))
    centres = (placed.join(shares, "cell").where("pmod(xxhash64(item), share) = 0").select("cell", "vector")
               .groupBy("cell").applyInArrow(_centre, "cell long, centre array<double>"))
    return placed.join(centres, "cell").select("item", "cell", "copies", "vector", "centre").mapInArrow(
        lambda batches: _inner_rows(batches, cosine), "item long, cell long, copies long")


def _centre(table: pa.Table) -> pa.Table:
    vectors = unit_vectors(np.array(table.column("vector").to_pylist()))
    centre = vectors.mean(axis=0)
    return pa.table({"cell": table.column("cell")[:1], "centre": [centre if centre.any() else vectors[0]]})


def _inner_rows(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Rows whose angle to their centre is under half the angle of ``cosine``, by more than rounding could change."""
    widest = np.arccos(min(cosine, 1.0)) / 2 - 1e-6
    for batch in batches:
        for (rows, vectors), (_, centres) in zip(_unit_rows(batch.column("vector")), _unit_rows(batch.column("centre"))):
            inner = np.arccos(np.clip((vectors * centres).sum(axis=1), -1, 1)) < widest
            yield batch.select(["item", "cell", "copies"]).take(pa.array(rows[inner]))


def _unit_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of some vectors of the same length, and these as unit vectors, until all had their turn."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        for some in np.array_split(rows, len(rows) // 4096 + 1):
            yield some, unit_vectors(values[starts[some][:, None] + np.arange(size)])


def _key_rows(batches: Iterator[pa.RecordBatch], tables: int, hashes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, parts = batch.column("item").to_numpy(), batch.column("part").to_numpy().view(np.uint64)
        for some, vectors in _unit_rows(batch.column("vector")):
            for table in range(tables):
                salt = mix(parts[some] + np.uint64(table * 1_000_003 + vectors.shape[1]))
                for keys in polytope_keys(vectors, table, hashes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mix(keys ^ salt).view(np.int64)), pa.array(items[some])], ["key", "item"])


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def polytope_keys(vectors: np.ndarray, table: int, hashes: int) -> Iterator[np.ndarray]:
    """Each vector's own key in a table, then the neighbouring ones."""
    first, second = [], []
    for k in range(hashes):
        turned = _rotate(vectors, np.random.default_rng([table, k]))
        size = np.abs(turned)
        order = np.argpartition(size, -2, axis=1)[:, -2:] if size.shape[1] > 1 else np.zeros((len(size), 2), int)
        a, b = order[:, 0], order[:, 1]
        rows = np.arange(len(size))
        swap = size[rows, a] > size[rows, b]
        best, next_ = np.where(swap, a, b), np.where(swap, b, a)
        first.append((2 * best + (turned[rows, best] < 0)).astype(np.uint64))
        second.append((2 * next_ + (turned[rows, next_] < 0)).astype(np.uint64))
    for chosen in [first, *([*first[:k], second[k], *first[k + 1:]] for k in range(hashes))]:
        key = np.zeros(len(vectors), np.uint64)
        for part in chosen:
            key = mix(key + part + np.uint64(1))
        yield key


def _rotate(vectors: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Three rounds of random signs and the fast Hadamard transform, on vectors filled up to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors
    for _ in range(3):
        turned = turned * random.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            half *= 2
        turned = turned.reshape(len(vectors), size)
    return turned


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """For each linked item of a pair of blocks: the rows it links with here, and the smallest item it reaches here.

    A pair that has several groups in common counts in the one with the
    smallest leader only, and a pair near the centre of one cell not at all.
    """
    items, blocks = table.column("item").to_numpy(), table.column("block").to_numpy()
    parts, copies = table.column("part").to_numpy(), table.column("copies").to_numpy()
    leader = table.column("leader")[0].as_py()
    rows = table.column("vector").to_pylist()
    leaders = [[x for x in own if x < leader] for own in table.column("leaders").to_pylist()]
    known = {x: i for i, x in enumerate(sorted(set(itertools.chain(*leaders))))}
    within = np.zeros((len(items), max(1, len(known))), np.float32)
    for i, own in enumerate(leaders):
        within[i, [known[x] for x in own]] = 1
    sizes = np.array([len(row) for row in rows])
    linked = np.zeros((len(items), len(items)), bool)
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        vectors = unit_vectors(np.array([rows[i] for i in at]))
        linked[np.ix_(at, at)] = vectors @ vectors.T >= cosine
    cells = table.column("cell").fill_null(0).to_numpy()
    linked &= (cells[:, None] != cells) | (cells == 0)
    linked &= (parts[:, None] == parts) & (within @ within.T == 0) & (items[:, None] != items)
    if table.column("low")[0].as_py() != table.column("high")[0].as_py():
        linked &= blocks[:, None] != blocks
    lowest, before = items, None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.minimum(before, np.where(linked, before, np.iinfo(np.int64).max).min(axis=1))
    some = linked.any(axis=1)
    return pa.table([items[some], lowest[some], (linked @ copies)[some]], ["a", "b", "links"])
