"""Generic operators against brute-force versions on small, built rows."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from martwright.functions.columns import mean_half_up, platform_revenue, whole_years
from martwright.operators.constraints import check_constraints
from martwright.operators.keys import assign_keys
from martwright.operators.merge import pick_first, upsert
from martwright.operators.ranking import top_per_group


def test_distributed_numbering_equals_row_number(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(10**9), 5000)
    rows = spark.createDataFrame([(f"k{k:010d}", k % 3) for k in keys], "name string, part int").repartition(7)
    numbered = assign_keys(rows, ["name"], 100, "id", num_partitions=5)
    got = {r.name: r.id for r in numbered.collect()}
    expected = {name: 100 + i + 1 for i, name in enumerate(sorted(got))}
    assert got == expected


def test_single_task_numbering_matches_distributed(spark):
    rows = spark.createDataFrame([(f"n{i % 97}-{i}",) for i in range(300)], "name string")
    a = {r.name: r.id for r in assign_keys(rows, ["name"], 0, "id").collect()}
    b = {r.name: r.id for r in assign_keys(rows.repartition(7), ["name"], 0, "id", num_partitions=3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 301))


def test_numbering_empty_input(spark):
    rows = spark.createDataFrame([], "name string")
    assert assign_keys(rows, ["name"], 5, "id").count() == 0


def test_pick_first_orders_nulls_last_and_desc_dates(spark):
    import datetime as dt

    d = dt.date
    rows = spark.createDataFrame(
        [
            ("a", None, "done"),
            ("a", d(2022, 1, 3), "delivery"),
            ("a", d(2022, 1, 3), "created"),
            ("b", None, None),
            ("b", None, "x"),
        ],
        "k string, completed date, status string",
    )
    picked = {r.k: (r.completed, r.status) for r in pick_first(rows, ["k"], [("completed", "desc"), ("status", "asc")], ["completed", "status"]).collect()}
    assert picked == {"a": (d(2022, 1, 3), "created"), "b": (None, "x")}


def test_upsert_keeps_ids_and_restamps_only_changes(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1)
    target = spark.createDataFrame(
        [(1, "ann", "x", t0), (2, "bob", "y", t0)], "id long, name string, addr string, load_dttm timestamp_ntz"
    )
    incoming = spark.createDataFrame([("ann", "x"), ("bob", "z"), ("cy", None)], "name string, addr string")
    res = upsert(target, incoming, ["name"], ["addr"], "id", t1)
    got = {r.name: (r.id, r.addr, r.load_dttm, r.is_new, r.is_changed) for r in res.flagged.collect()}
    assert (res.max_id, res.touched) == (max(v[0] for v in got.values()), sum(v[2] == t1 for v in got.values()))
    assert got == {
        "ann": (1, "x", t0, False, False),
        "bob": (2, "z", t1, False, True),
        "cy": (3, None, t1, True, False),
    }


def test_top_per_group_ties_to_smallest(spark):
    counts = spark.createDataFrame([(1, "b", 2), (1, "a", 2), (1, "c", 1), (2, "z", 5)], "g int, item string, n long")
    got = {r.g: (r.item, r.n) for r in top_per_group(counts, ["g"], ["item"], "n").collect()}
    assert got == {1: ("a", 2), 2: ("z", 5)}


def test_money_rounding_half_away_from_zero(spark):
    cases = [(Decimal("205.00"), 3), (Decimal("145.00"), 2), (Decimal("0.05"), 2), (Decimal("1.00"), 3), (Decimal("-0.05"), 2)]
    df = spark.createDataFrame(cases, "total decimal(25,2), n long")
    got = [(r.avg, r.platform) for r in df.select(mean_half_up(F.col("total"), F.col("n")).alias("avg"), platform_revenue(F.col("total")).alias("platform")).collect()]
    assert got == [
        (Decimal("68.33"), 21),
        (Decimal("72.50"), 15),
        (Decimal("0.03"), 0),
        (Decimal("0.33"), 0),
        (Decimal("-0.03"), 0),
    ]


def test_whole_years_counts_completed_anniversaries(spark):
    import datetime as dt

    d = dt.date
    cases = [(d(2000, 2, 29), d(2025, 2, 28), 24), (d(2000, 2, 29), d(2025, 3, 1), 25), (d(1990, 5, 5), d(2020, 5, 5), 30)]
    df = spark.createDataFrame(cases, "b date, on date, years int")
    assert [r.y for r in df.select(whole_years(F.col("b"), F.col("on")).alias("y")).collect()] == [c[2] for c in cases]


def test_check_constraints_reports_nulls_and_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", "x"), (2, None, "y")], "k int, p string, v string")
    got = sorted(tuple(r) for r in check_constraints(df, ["p", "v"], ["k", "p"]).collect())
    assert got == [("not_null", "p", 1), ("not_null", "v", 1), ("unique", "k,p", 2)]


def test_violating_rows_lists_each_broken_rule(spark):
    from martwright.operators.constraints import violating_rows

    df = spark.createDataFrame([(1, "a", None), (1, "a", "x"), (2, None, "y"), (3, "c", "z")], "k int, p string, v string")
    got = sorted(((r.k, r.p, r.v, tuple(r.broken_rules)) for r in violating_rows(df, ["p", "v"], ["k", "p"]).collect()), key=repr)
    assert got == sorted(
        [
            (1, "a", None, ("not_null:v", "unique:k,p")),
            (1, "a", "x", ("unique:k,p",)),
            (2, None, "y", ("not_null:p",)),
        ],
        key=repr,
    )
