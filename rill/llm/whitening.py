"""Whitening of embeddings by spectrum slicing.

The covariance of all vectors is summed up where they lie; only a matrix of
``dims`` x ``dims`` numbers reaches the driver, whatever the number of vectors.
Its leading eigenvectors are found there one by one:

1. Factorising the covariance minus a shift as L D Lᵀ tells how many eigenvalues
   lie above the shift: as many as D has positive ones. Halving intervals by such
   counts isolates each eigenvalue.
2. Rayleigh quotient iteration from within the interval converges cubically.
3. Two more counts, just below and just above the result, certify its number.

Eigenvalues that no count tells apart are equal to working precision. Their
vectors are found together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.shipping import ship

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
NO_VARIANCE = 2e-11  # of the greatest; below it, rounding would show in whitened values
EPS = float(np.finfo(np.float64).eps)
_SLICE = 32  # numbers of a matrix row that are summed up in one row of a table


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    The inertia of L D Lᵀ, with blocks of one or two rows in D; the larger pivot
    is taken each time, so no element grows much.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        on = int(np.argmax(np.diagonal(size)))
        i, j = divmod(int(np.argmax(size)), len(rest))
        if size[i, j] == 0:
            break  # what is left equals the shift
        pivots = [on] if size[on, on] >= 0.6404 * size[i, j] else [i, j]  # (1 + sqrt(17)) / 8 bounds the growth best
        block, others = rest[np.ix_(pivots, pivots)], np.delete(np.arange(len(rest)), pivots)
        above += int(block[0, 0] > 0) if len(pivots) == 1 else 1  # a block of two has one of each sign
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return above


def _rayleigh(matrix: np.ndarray, low: float, high: float, found: np.ndarray) -> tuple[float, np.ndarray] | None:
    """The eigenvalue between two bounds, which hold no other, and its vector; None if the iteration leaves them."""
    n = len(matrix)
    vector, value = np.random.default_rng(n).standard_normal(n), (low + high) / 2
    norm = np.abs(matrix).sum(axis=1).max()
    for step in range(40):
        shifted = matrix - value * np.eye(n)
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(shifted + 4 * EPS * norm * np.eye(n), vector)
        vector /= np.abs(vector).max()
        vector -= found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        if step < 2:
            continue  # the middle of the interval is the shift until the vector leans towards the nearest one
        value = float(vector @ matrix @ vector)
        if not low <= value <= high:
            return None
        if np.linalg.norm(matrix @ vector - value * vector) <= 8 * EPS * norm:
            return value, vector
    return None


def _together(matrix: np.ndarray, value: float, many: int, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values and vectors of ``many`` eigenvalues that lie as close to ``value`` as precision goes."""
    n, norm = len(matrix), np.abs(matrix).sum(axis=1).max()
    vectors = np.random.default_rng(n).standard_normal((n, many))
    shifted = matrix - (value + 16 * EPS * norm) * np.eye(n)
    for _ in range(4):
        vectors = np.linalg.solve(shifted, vectors)
        vectors -= found @ (found.T @ vectors)
        vectors, _ = np.linalg.qr(vectors)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def leading_eigenvectors(matrix: np.ndarray, many: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues above zero of a covariance, falling, and their unit vectors as columns.

    There are fewer than ``many`` where fewer differ from zero by more than
    rounding: the vectors then lie in a space of so few dimensions.
    """
    n, norm = len(matrix), float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0
    values, vectors, narrow = np.empty(0), np.empty((n, 0)), 32 * EPS * norm * n
    counts = {0.0: n, norm + narrow: 0}  # how many eigenvalues exceed each shift tried

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    many = min(many, above(narrow + NO_VARIANCE * norm)) if norm else 0
    while len(values) < many:
        number = len(values) + 1
        low = max(shift for shift, count in counts.items() if count >= number)
        high = min(shift for shift, count in counts.items() if count < number)
        while True:
            found = None
            if above(low) == number and above(high) == number - 1 and high < 2 * low:
                found = _rayleigh(matrix, low, high, vectors)
            if found and above(found[0] - narrow) >= number > above(found[0] + narrow):
                value, vector = found
                values, vectors = np.append(values, value), np.column_stack([vectors, vector])
                break
            if high - low <= narrow:
                some, columns = _together(matrix, (low + high) / 2, above(low - narrow) - number + 1, vectors)
                values, vectors = np.append(values, some), np.column_stack([vectors, columns])
                break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
    return values[:many], vectors[:, :many]


def _entries(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors as whole numbers, one in a row."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return np.floor(SCALE * values.astype(np.float64)).astype(np.int64).reshape(-1, dims) + OFFSET


def _column_sums(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(dims, object)  # Python's integers have no limit
    for batch in batches:
        x = _entries(batch.column(1), dims)
        sums += (x >> 32).sum(axis=0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
    yield pa.RecordBatch.from_pydict({"dim": pa.array(range(dims), pa.int32()),
                                      "total": pa.array(sums.tolist(), pa.decimal128(38, 0))})


def _products(batches: Iterator[pa.RecordBatch], rows_of: Callable[[pa.Array], np.ndarray],
              dims: int) -> Iterator[pa.RecordBatch]:
    """The sum of the products of every two columns, in slices of ``_SLICE`` numbers."""
    wide = -(-dims // _SLICE) * _SLICE
    total = np.zeros((dims, wide))
    for batch in batches:
        for i in range(0, batch.num_rows, 4096):
            rows = rows_of(batch.column(1).slice(i, 4096))
            total[:, :dims] += rows.T @ rows
    slices = wide // _SLICE
    yield pa.RecordBatch.from_pydict({
        "line": pa.array(np.repeat(np.arange(dims, dtype=np.int32), slices)),
        "part": pa.array(np.tile(np.arange(slices, dtype=np.int32), dims)),
        "products": pa.FixedSizeListArray.from_arrays(pa.array(total.ravel()), _SLICE).cast(pa.list_(pa.float64()))})


def _mean_products(vectors: DataFrame, n: int, rows_of: Callable[[pa.Array], np.ndarray], dims: int) -> np.ndarray:
    """The covariance of centred rows, summed up on the executors."""
    parts = vectors.mapInArrow(lambda batches: _products(batches, rows_of, dims),
                               "line int, part int, products array<double>")
    sums = parts.groupBy("line", "part").agg(*[F.sum(F.col("products")[i]).alias(f"p{i}") for i in range(_SLICE)])
    matrix = np.zeros((dims, -(-dims // _SLICE), _SLICE))
    for row in sums.collect():
        matrix[row.line, row.part] = row[2:]
    return matrix.reshape(dims, -1)[:, :dims] / n


def _deviations(gaps: np.ndarray, n: int, rest: list[int]) -> list[int]:
    """For each row the sum of (n * gap - rest)^2, exactly."""
    large = int(np.abs(gaps).max(initial=0)), max(map(abs, rest))
    kind = np.int64 if len(rest) * large[0] * max(large) < 1 << 62 else object
    gaps, rest_ = gaps.astype(kind), np.array(rest, kind)
    squares, products = (gaps * gaps).sum(axis=1).astype(object), (gaps * rest_).sum(axis=1).astype(object)
    return (n * n * squares - 2 * n * products + sum(x * x for x in rest)).tolist()


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Each vector on the leading principal components, scaled to unit variance.

    Every number c of a vector counts as the integer ``floor(1024 * c) + 100000``.
    Returns a row for each vector and component: ``vec_id``; ``component``, from 1
    by falling variance; ``n``, the number of vectors; ``deviation``, the exact
    sum over all dimensions of (n * x - S)^2, with S the sum of a dimension;
    ``whitened``; ``explained``, the component's share of the whole variance; and
    ``identity_error``, by how much the covariance of ``whitened`` differs from the
    identity at most, measured on all rows.

    Left out are vectors that are null or empty, hold null or non-finite numbers or
    numbers beyond 64-bit integers, or have another length than most (of lengths
    equally frequent, the greatest counts). Components without variance are left
    out too, so equal vectors give no rows, nor does an empty table. Null and
    repeated ids are kept as they are; other columns are left out.
    """
    ship(table.sparkSession)
    limit = float(1 << 52)
    fits = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    usable = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        fits & (F.size("vector") > 0))
    kind = usable.schema["vec_id"].dataType.simpleString()
    most = usable.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n")).orderBy(
        F.desc("n"), F.desc("dims")).head()
    dims, n = most or (1, 0)
    vectors = usable.where(F.size("vector") == dims)
    sums = {row.dim: int(row.total) for row in vectors.mapInArrow(
        lambda batches: _column_sums(batches, dims), "dim int, total decimal(38,0)").groupBy("dim").agg(
        F.sum("total").cast("decimal(38,0)").alias("total")).collect()} if n else {}
    # Centred at the integers next to the means, the numbers are small and their products exact.
    centre = [(2 * total + n) // (2 * n) for _, total in sorted(sums.items())]
    rest = [total - n * c for (_, total), c in zip(sorted(sums.items()), centre, strict=True)]
    centres, shift = np.array(centre, np.int64), np.array([r / n for r in rest])
    gaps_of = lambda column: _entries(column, dims) - centres
    covariance = _mean_products(vectors, n, lambda column: gaps_of(column).astype(np.float64), dims) if n else \
        np.zeros((dims, dims))
    covariance -= np.outer(shift, shift) if n else 0
    values, axes = leading_eigenvectors(covariance, components)
    scaled, many = axes / np.sqrt(values), len(values)
    whitened_of = lambda gaps: (gaps - shift) @ scaled
    error = float(np.abs(_mean_products(vectors, n, lambda column: whitened_of(gaps_of(column)), many)
                         - np.eye(many)).max()) if many else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = gaps_of(batch.column(1))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0), "deviation": pa.array(_deviations(gaps, n, rest), pa.decimal128(38, 0)),
                "whitened": pa.array(list(whitened_of(gaps)), pa.list_(pa.float64()))})

    shares = F.array(*[F.lit(float(value / np.trace(covariance))) for value in values]).cast("array<double>")
    rows = vectors.where(F.lit(many > 0)).mapInArrow(
        project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"))
