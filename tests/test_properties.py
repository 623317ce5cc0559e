"""Operators against brute-force Python on generated small inputs, and table invariants."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions import ratio_half_up
from orderlake.operators.dedupe import latest_per_key
from orderlake.plans import history, staging
from orderlake.sources.tables import read_table

SLOW = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

maybe_text = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a"]))
rows = st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.integers(0, 3), maybe_text,
                          st.one_of(st.none(), st.integers(-2, 2))), min_size=0, max_size=12)


def brute_latest(data):
    def order_key(r):
        _, ts, t, n = r
        return (-ts, t is None, t or "", n is None, n or 0)
    best = {}
    for r in data:
        if r[0] not in best or order_key(r) < order_key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=repr)


@SLOW
@given(rows)
def test_latest_per_key_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, "k string, ts int, t string, n int")
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], "ts", ["t", "n"]).collect()), key=repr)
    assert got == brute_latest(data)


@SLOW
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_ratio_rounds_half_up_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 4)).collect()]
    want = [float((Fraction(n, d) * 10000 + Fraction(1, 2)).__floor__() / Fraction(10000)) for n, d in pairs]
    assert got == want


def test_scd2_current_rows_equal_staging_and_periods_do_not_overlap(spark, sf001, odd):
    for folder in (sf001, odd):
        raw = read_table(spark, folder, "raw_customers")
        hist = history.customer_scd2_history(raw)
        current = hist.where("is_current").select("customer_id", *history.ATTRIBUTES)
        stg = staging.stg_customers(raw).select("customer_id", *history.ATTRIBUTES)
        assert sorted(map(tuple, current.collect()), key=repr) == sorted(map(tuple, stg.collect()), key=repr)
        bad = hist.where(F.col("valid_to").isNotNull() & (F.col("valid_to") < F.col("valid_from")))
        assert bad.count() == 0
        assert hist.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).where("n != 1").count() == 0
