"""The block-decomposed prefix scan against a plain Python fold, on generated
inputs with nulls, repeated keys and any block size."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rill import schemas
from rill.operators.prefix import Measure, key_blocks, order_blocks, prefix_aggregate

KEYS = st.sampled_from(["a", "b", "c", None])
VALUES = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))
ROWS = st.lists(st.tuples(KEYS, VALUES), min_size=1, max_size=40)


def fold(rows, kind, exclusive):
    out, state = [], {}
    for key, value in rows:
        acc = state.get(key)
        before = acc
        if value is not None:
            if acc is None:
                acc = value
            elif kind == "sum":
                acc = acc + value
            elif kind == "min":
                acc = min(acc, value)
            else:
                acc = max(acc, value)
        state[key] = acc
        out.append(before if exclusive else acc)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, kind=st.sampled_from(["sum", "min", "max"]), exclusive=st.booleans(),
       rows_per_block=st.integers(min_value=1, max_value=8), keyed=st.booleans())
def test_prefix_scan_equals_fold(spark, rows, kind, exclusive, rows_per_block, keyed):
    df = spark.createDataFrame([(i, k if keyed else "all", v) for i, (k, v) in enumerate(rows)], schemas.PAIR)
    blocks = order_blocks(df, "seq", rows_per_block).number()
    scanned = prefix_aggregate(df, ["key"] if keyed else [], [F.col("seq")], [blocks],
                               [Measure("out", kind, F.col("value"), exclusive)], bounded_blocks=True)
    got = [r.out for r in scanned.orderBy("seq").collect()]
    expected = fold([(k if keyed else "all", v) for k, v in rows], kind, exclusive)
    assert got == expected


def test_hot_key_is_cut_into_bounded_blocks(spark):
    """One key holding a third of all rows is cut into blocks of about
    rows_per_block rows; the other keys stay single blocks."""
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 97}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, schemas.PAIR)
    staged = key_blocks(df, ["key"], order_blocks(df, "seq", rows_per_block=100))
    sizes = staged.groupBy("key", "__blk").count().collect()
    hot = [r["count"] for r in sizes if r.key == "hot"]
    assert len(hot) >= 19 and max(hot) <= 150
    cold = {r.key for r in sizes if r.key != "hot"}
    assert all(sum(1 for r in sizes if r.key == k) == 1 for k in cold)
    scanned = prefix_aggregate(staged, ["key"], [F.col("seq")], [F.col("__blk")],
                               [Measure("n", "count", F.lit(1))], split=F.col("__split"))
    got = {r.seq: r.n for r in scanned.where("key = 'hot'").collect()}
    assert got == {s: s // 3 + 1 for s in range(0, 6000, 3)}


def test_gaps_in_the_order_leave_blocks_equally_full(spark):
    """Early values far before the others, and a gap in the middle, don't crowd the rows into few blocks."""
    seqs = [-2**40, 0, *range(10**12, 10**12 + 3000), *range(10**15, 10**15 + 3000)]
    df = spark.createDataFrame([(s, "hot", 1) for s in seqs], schemas.PAIR)
    blocks = order_blocks(df, "seq", rows_per_block=100)
    for cut in (df.select(blocks.number().alias("b"), "seq"), key_blocks(df, ["key"], blocks).selectExpr("__blk b", "seq")):
        sizes = cut.groupBy("b").agg(F.count("*").alias("n"), F.min("seq").alias("lo")).orderBy("b").collect()
        assert len(sizes) >= 50 and max(r.n for r in sizes) <= 150
        assert [r.lo for r in sizes] == sorted(r.lo for r in sizes)
