"""User-supplied Python functions per record, per key and per window.

Built-in column expressions are the fast path and every job in this package
uses them. These operators are the fallback for logic that can only be
written in Python. All of them move data as Arrow batches into pandas
(vectorised UDFs, ``mapInPandas``, ``applyInPandas``), never row by row
through the JVM boundary:

* ``map_column``      - one output value per record (scalar pandas UDF);
* ``filter_rows``     - a user predicate (boolean pandas UDF);
* ``flat_map``        - any number of outputs per record (``mapInPandas``);
* ``key_by_function`` - a computed key, then routing by it;
* ``accumulate``      - an accumulator with create / add / merge / result per
                        group, combined before the shuffle;
* ``reduce_running``  - a per-key fold emitting its value after every row,
                        split into seq blocks so a hot key is not one task
                        (the fold must be associative);
* ``window_function`` - a whole-window function that sees the key, the
                        window bounds, the firing watermark and all rows;
* ``apply_to_reports`` - the same function over finished window reports,
                        from the batch report or the window stream.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rill.operators.prefix import MAX_BLOCKS, ROWS_PER_BLOCK, key_blocks, order_blocks
from rill.operators.transforms import key_by
from rill.operators.watermarks import classify_late, firing_watermarks

# Python callbacks defined here travel to the workers by value, so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_column(df: DataFrame, fn: Callable[..., pd.Series], return_type: str | T.DataType,
               inputs: list[str], out: str, keep: list[str] | None = None) -> DataFrame:
    """One output per record: ``fn`` maps input Series to an output Series."""
    udf = F.pandas_udf(fn, return_type)
    keep = keep if keep is not None else df.columns
    return df.select(*keep, udf(*[F.col(c) for c in inputs]).alias(out))


def filter_rows(df: DataFrame, predicate: Callable[..., pd.Series], inputs: list[str]) -> DataFrame:
    """Keeps the records for which the predicate is true (null counts as false)."""
    udf = F.pandas_udf(predicate, "boolean")
    return df.where(F.coalesce(udf(*[F.col(c) for c in inputs]), F.lit(False)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType) -> DataFrame:
    """Any number of outputs per record: ``fn`` maps a batch of records to a
    batch of outputs with the given schema."""

    def run(batches):
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def key_by_function(df: DataFrame, fn: Callable[..., pd.Series], inputs: list[str], out: str = "key",
                    key_type: str = "string", order: list[str] | None = None) -> DataFrame:
    """Adds a computed key and brings rows with equal keys together, sorted by ``order``.

    A key with a large share of the rows spans neighbouring partitions (see ``key_by``).
    """
    keyed = df.withColumn(out, F.pandas_udf(fn, key_type)(*[F.col(c) for c in inputs]))
    return key_by(keyed, out, order)


def _is_null(x) -> bool:
    return x is None or (isinstance(x, float) and x != x)


def _same(a: tuple, b: tuple | None) -> bool:
    return b is not None and all((x == y) or (_is_null(x) and _is_null(y)) for x, y in zip(a, b))


def _in_sorted_runs(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows routed by ``keys`` and sorted, so that each group is one contiguous,
    ordered run inside one partition; a Python pass then walks many groups
    per Arrow batch instead of paying a pandas call per group."""
    return df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)


def _lists(batch: pa.RecordBatch, *names: str) -> list[list]:
    """Columns as Python values; unlike pandas, Arrow keeps integers exact beside nulls."""
    return [batch.column(name).to_pylist() for name in names]


def _with_values(batch: pa.RecordBatch, keep: list[str], name: str, values: list) -> pa.RecordBatch:
    """The columns ``keep``, and ``name`` with new values of its type."""
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(values, batch.column(name).type)],
                                      names=[*keep, name])


def accumulate(df: DataFrame, group_by: list[str], inputs: list[str], create: Callable[[], object],
               add: Callable[..., object], merge: Callable[[object, object], object],
               result: Callable[[object], object], return_type: str = "double", out: str = "result",
               held_groups: int = 10_000) -> DataFrame:
    """Per group: ``acc = create()``, ``acc = add(acc, *row)`` for every row,
    then one output row with ``result(acc)``.

    Each task first accumulates the rows it reads, holding at most
    ``held_groups`` groups at a time. Only these partial accumulators are
    shuffled, pickled, and joined by ``merge``; so a hot group reaches its task
    as a few values. ``add`` and ``merge`` may change and return their first
    argument. Rows of a group come in no particular order.
    """
    width = len(group_by)
    keys = T.StructType([df.schema[c] for c in group_by])
    partial_schema = T.StructType([*keys, T.StructField("__acc", T.BinaryType())])
    schema = T.StructType([*keys, T.StructField(out, T.DataType.fromDDL(return_type))])
    partial_types, types = to_arrow_schema(partial_schema), to_arrow_schema(schema)

    def table(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds)

    def partials(batches):
        held = {}
        pack = lambda: table([(*group, pickle.dumps(acc)) for group, acc in held.items()], partial_types)
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                group = row[:width]
                if group not in held:
                    if len(held) >= held_groups:
                        yield pack()
                        held = {}
                    held[group] = create()
                held[group] = add(held[group], *row[width:])
        yield pack()

    def merged(batches):
        current, acc = None, None
        for batch in batches:
            done = []
            for *group, packed in zip(*[column.to_pylist() for column in batch.columns]):
                if _same(group, current):
                    acc = merge(acc, pickle.loads(packed))
                else:
                    if current is not None:
                        done.append((*current, result(acc)))
                    current, acc = group, pickle.loads(packed)
            yield table(done, types)
        if current is not None:
            yield table([(*current, result(acc))], types)

    # Inputs may repeat grouping columns, so they are renamed by position.
    rows = df.select(*group_by, *[F.col(c).alias(f"__in{i}") for i, c in enumerate(inputs)])
    return _in_sorted_runs(rows.mapInArrow(partials, partial_schema), group_by, []).mapInArrow(merged, schema)


def reduce_running(df: DataFrame, key: str, value: str, fn: Callable[[object, object], object],
                   value_type: str = "long", out: str = "reduced", rows_per_block: int = ROWS_PER_BLOCK,
                   max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """A per-key fold in seq order, emitting the folded value after every row.

    The first row of a key seeds the fold. ``fn`` must be associative: rows
    are folded inside seq blocks of a key, the block results are folded in
    block order to give each block's carry, and the carry is folded into the
    block's running values. Only hot keys (more than ``rows_per_block`` rows)
    are cut into blocks, so a hot key is spread over many tasks and the others
    are folded in one pass. Null keys form one group.
    """
    keyed = df.select("seq", F.col(key).cast("string").alias(key), F.col(value).cast(value_type).alias("__v"))
    blocked = key_blocks(keyed, [key], order_blocks(keyed, "seq", rows_per_block, max_blocks)).drop("__split")
    schema = f"seq long, `{key}` string, __blk long, __v {value_type}"

    def fold_blocks(batches):
        current, acc = None, None
        for batch in batches:
            vals = []
            for k, blk, v in zip(*_lists(batch, key, "__blk", "__v")):
                if (k, blk) == current:
                    acc = fn(acc, v)
                else:
                    current, acc = (k, blk), v
                vals.append(acc)
            yield _with_values(batch, ["seq", key, "__blk"], "__v", vals)

    inner = _in_sorted_runs(blocked, [key, "__blk"], ["seq"]).mapInArrow(fold_blocks, schema)
    last = inner.groupBy(key, "__blk").agg(F.max_by("__v", "seq").alias("__v"))

    def carries(batches):
        current, acc = None, None
        for batch in batches:
            vals = []
            for k, v in zip(*_lists(batch, key, "__v")):
                if (k,) != current:
                    current, acc = (k,), None
                vals.append(acc)
                acc = v if acc is None else fn(acc, v)
            yield _with_values(batch, [key, "__blk"], "__v", vals).rename_columns([key, "__blk", "__c"])

    carry = _in_sorted_runs(last, [key], ["__blk"]).mapInArrow(
        carries, f"`{key}` string, __blk long, __c {value_type}")
    joined = inner.join(carry, [inner[key].eqNullSafe(carry[key]), inner["__blk"] == carry["__blk"]], "left")

    def combine(batches):
        for batch in batches:
            vals = [v if c is None else fn(c, v) for c, v in zip(*_lists(batch, "__c", "__v"))]
            yield _with_values(batch, ["seq", key], "__v", vals).rename_columns(["seq", key, out])

    return joined.select("seq", inner[key].alias(key), "__v", "__c").mapInArrow(
        combine, f"seq long, `{key}` string, `{out}` {value_type}")


def window_function(df: DataFrame, key: str, fn: Callable[[object, int, int, int, list[tuple]], list[tuple]],
                    schema: str | T.StructType, size_ms: int = 10_000, offset_ms: int = 0,
                    delay_ms: int = 1_000, **sizing) -> DataFrame:
    """A whole-window function over tumbling event-time windows.

    Late rows are dropped as in the window jobs. For every (key, window) with
    kept rows, ``fn(key, window_start, window_end, watermark, rows)`` is called
    with the window's rows as tuples of the input columns in seq order, and
    returns any number of output tuples matching ``schema``. The watermark is
    the one at which the window fired. Windows are walked in one pass over
    partitions sorted by (key, window, seq).
    """
    columns = df.columns
    classified = classify_late(df, size_ms, offset_ms, delay_ms, **sizing)
    kept = classified.where(~F.col("dropped")).drop("dropped", "wm_before", "wm_after")
    fired = firing_watermarks(classified, kept.select("window_end"), size_ms, offset_ms)
    with_wm = kept.join(fired, "window_end").select(key, "window_start", "window_end", "watermark", *[
        c for c in columns])
    staged = _in_sorted_runs(with_wm, [key, "window_start"], ["seq"])
    out_schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches):
        current, meta, rows = None, None, []
        for pdf in batches:
            outputs = []
            for rec in pdf.itertuples(index=False, name=None):
                group = (rec[0], rec[1])
                if not _same(group, current):
                    if current is not None:
                        outputs.extend(fn(*meta, rows))
                    k = None if _is_null(rec[0]) else rec[0]
                    current, meta, rows = group, (k, int(rec[1]), int(rec[2]), int(rec[3])), []
                rows.append(tuple(None if _is_null(v) else v for v in rec[4:]))
            if outputs:
                yield pd.DataFrame(outputs, columns=out_schema.names)
        if current is not None:
            yield pd.DataFrame(list(fn(*meta, rows)), columns=out_schema.names)

    return staged.mapInPandas(run, out_schema)


def apply_to_reports(reports: DataFrame, key: str, fn: Callable[[object, int, int, int, list[tuple]], list[tuple]],
                     schema: str | T.StructType) -> DataFrame:
    """Runs a whole-window function over finished window reports.

    ``reports`` has one row per window with ``key``, window_start, window_end,
    watermark and events (seq, user, url, timestamp), as the batch window
    report and the window stream produce them; the grouping has already been
    done by Spark, so Python only sees one finished window at a time.
    ``fn(key, window_start, window_end, watermark, rows)`` returns output
    tuples matching ``schema``.
    """
    out_schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches):
        for pdf in batches:
            outputs = []
            for k, start, end, watermark, events in zip(pdf[key], pdf["window_start"], pdf["window_end"],
                                                        pdf["watermark"], pdf["events"]):
                rows = [(e["seq"], e["user"], e["url"], e["timestamp"]) for e in events]
                outputs.extend(fn(None if _is_null(k) else k, int(start), int(end), int(watermark), rows))
            yield pd.DataFrame(outputs, columns=out_schema.names)

    return reports.select(key, "window_start", "window_end", "watermark", "events").mapInPandas(run, out_schema)
