"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine c lie at squared distance 2 - 2c. A random rotation
spreads that distance over all dimensions, which are split into blocks. If the
squared distance is within its limit, at least one block keeps within its
proportional share. So each block is range-joined on its own under that share,
and the candidates are verified with the exact cosine.

The range join of a block cuts its first coordinate into slabs. A vector looks
for partners in its own slab; partners are copied into each slab their range
reaches. Large slabs are dealt out further into tiles, and each pair of tiles is
matched on its own, so no task holds more than two tiles and no pair leaves a
task. A pair counts in the first block that admits it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.components import components
from rill.llm.shipping import ship
from rill.session import fresh_dir

MIN_COSINE = 0.93
BLOCK_DIMS = 8
TILE_ROWS = 4096


def rotation(dims: int, seed: int = 7) -> np.ndarray:
    """A random rotation, the same on every machine for a seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def reach(dims: int, block: int, min_cosine: float) -> float:
    """The distance within which one of the blocks of a linked pair must lie, with room for rounding."""
    return math.sqrt(max(2 - 2 * min_cosine, 0) * block / dims) + 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _slabs(batches: Iterator[pa.RecordBatch], min_cosine: float, block: int) -> Iterator[pa.RecordBatch]:
    """The slabs of each vector by block: its own, and those its range reaches."""
    for batch in batches:
        for dims, rows in _by_length(batch):
            unit = _unit(_matrix(rows.column(2)))
            turned = unit @ rotation(dims)
            node, label = (rows.column(i).to_numpy() for i in (0, 1))
            for number, at in enumerate(range(0, dims, block)):
                far = reach(dims, min(block, dims - at), min_cosine)
                first = turned[:, at]
                home, low, high = (np.floor(x / (2 * far)).astype(np.int64) for x in (first, first - far, first + far))
                for slab in range(-1, 2):
                    here = (home + slab >= low) & (home + slab <= high)
                    n = int(here.sum())
                    yield pa.RecordBatch.from_pydict({
                        "label": pa.array(label[here]), "dims": pa.array(np.full(n, dims)),
                        "block": pa.array(np.full(n, number)), "slab": pa.array((home + slab)[here]),
                        "home": pa.array(np.full(n, slab == 0)), "node": pa.array(node[here]),
                        "copies": rows.column(3).filter(pa.array(here)),
                        "vector": rows.column(2).filter(pa.array(here))})


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    import pyarrow.compute as pc

    lengths = pc.list_value_length(batch.column(2))
    for dims in pc.unique(lengths).to_pylist():
        yield dims, batch.filter(pc.equal(lengths, dims))


def _match(table: pa.Table, min_cosine: float, block: int) -> pa.Table:
    """Links of one tile: for each searching vector the number of linked ones, and links that span the groups."""
    number, dims = table.column("block")[0].as_py(), table.column("dims")[0].as_py()
    vectors = _unit(_matrix(table.column("vector").combine_chunks()))
    turned = vectors @ rotation(dims)
    node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
    search, partner = (np.flatnonzero(table.column(c).to_numpy()) for c in ("search", "partner"))
    shares = [(slice(at, at + block), reach(dims, min(block, dims - at), min_cosine) ** 2)
              for at in range(0, dims, block)]
    root, found = np.arange(len(node)), np.zeros(len(node), np.int64)

    def roots(x: np.ndarray) -> np.ndarray:
        while (root[x] != x).any():
            x = root[x]
        return x

    def near(rows: np.ndarray, part: slice, share: float) -> np.ndarray:
        a, b = turned[rows, part], turned[partner, part]
        return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T) <= share + 1e-9

    for i in range(0, len(search), 256):
        rows = search[i:i + 256]
        x, y = np.nonzero(near(rows, *shares[number]))
        for i_block, (part, share) in enumerate(shares[:number + 1]):  # pairs of an earlier block are counted there
            gap = turned[rows[x], part] - turned[partner[y], part]
            within = (gap * gap).sum(1) <= share
            mine = within if i_block == number else ~within
            x, y = x[mine], y[mine]
        x, y = rows[x], partner[y]
        for j in range(0, len(x), 1 << 16):
            a, b = x[j:j + (1 << 16)], y[j:j + (1 << 16)]
            linked = (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine) & (node[a] != node[b])
            a, b = a[linked], b[linked]
            np.add.at(found, a, copies[b])
            while len(a):  # join the trees of linked vectors; pairs that share a root are done
                a, b = roots(a), roots(b)
                apart = a != b
                a, b = a[apart], b[apart]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
    top = roots(np.arange(len(node)))
    linked = np.flatnonzero((found > 0) | (top != np.arange(len(node))))
    return pa.table({"node": pa.array(node[linked]), "root": pa.array(node[top[linked]]), "n": pa.array(found[linked])})


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = MIN_COSINE, block_dims: int = BLOCK_DIMS,
                           tile_rows: int = TILE_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors link when their labels are equal and their cosine is at least
    ``min_cosine``. A component is named by its smallest id; that vector is kept.
    Equal vectors take part once and are counted as often as they occur. A null
    label, and a vector that is null, empty, zero or holds null or non-finite
    numbers, link with nothing; vectors of different length do not link. Rows
    that repeat an id count as vectors of their own; a null id links with
    nothing. Other columns are left out.
    """
    spark, folder = table.sparkSession, fresh_dir(table.sparkSession, "vectors")
    ship(spark)
    every = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
              & F.exists("vector", lambda x: x != 0))
    # Equal vectors share 128 bits; the nodes are numbered once, when their table is written.
    every = every.withColumn("key", F.when(usable, F.struct(
        F.xxhash64("label", "vector").alias("one"), F.xxhash64(F.lit(1), "label", "vector").alias("two"))))
    classes = every.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id")).withColumn("node", F.monotonically_increasing_id())
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.schema(classes.schema).parquet(f"{folder}/classes")
    group = ["label", "dims", "block", "slab"]
    slabs = classes.select("node", "label", "vector", "copies").mapInArrow(
        lambda batches: _slabs(batches, min_cosine, block_dims),
        "label long, dims long, block long, slab long, home boolean, node long, copies long, vector array<double>")
    tiles = slabs.groupBy(*group).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("node", F.lit(3)), F.col("tiles")).cast("int")
    place = lambda search, partner, searching, found: F.struct(
        search.alias("search_tile"), partner.alias("partner_tile"), searching.alias("search"), found.alias("partner"))
    others = F.sequence(F.lit(0), F.col("tiles") - 1)
    as_search = F.transform(others, lambda i: place(F.col("own"), i, F.col("home"), i == F.col("own")))
    as_partner = F.transform(F.filter(others, lambda i: i != F.col("own")),
                             lambda i: place(i, F.col("own"), F.lit(False), F.lit(True)))
    dealt = (slabs.join(tiles, group).withColumn("own", own)
             .select("*", F.inline(F.concat(as_search, as_partner))).where("search or partner"))
    dealt.select(*group, "search_tile", "partner_tile", "search", "partner", "node", "copies", "vector").groupBy(
        *group, "search_tile", "partner_tile").applyInArrow(
        lambda tile: _match(tile, min_cosine, block_dims), "node long, root long, n long").write.parquet(
        f"{folder}/links")
    links = spark.read.schema("node long, root long, n long").parquet(f"{folder}/links")
    found = components(links.where("node <> root").select("node", "root"))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    named = (classes.select("key", "node", "copies", "first_id").join(counts, "node", "left").join(found, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    result = every.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
