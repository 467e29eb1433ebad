"""Joins of large tables are neither collected on the driver nor wider than they need to be."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martwright.operators.constraints import violating_rows
from martwright.operators.keys import complete_keys
from martwright.operators.merge import BROADCAST_IDS, upsert
from martwright.plans import history, quality, refresh, report, warehouse
from martwright.schemas import RECORD, SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from martwright.sources.tables import empty_sources


def _facts(spark, n=200):
    return spark.range(n).select(
        F.col("id").alias("order_id"),
        (F.col("id") % 50).alias("customer_id"),
        F.lit(1).cast("long").alias("craftsman_id"),
        F.lit(1).cast("long").alias("product_id"),
        F.lit(dt.date(2024, 1, 5)).alias("order_created_date"),
        F.lit(None).cast("date").alias("order_completion_date"),
        F.when(F.col("id") % 10 == 0, "done").otherwise("created").alias("order_status"),
        F.lit("2024-02-01").cast("timestamp_ntz").alias("load_dttm"),
    )


def test_many_parties_are_not_broadcast(spark, capsys):
    facts = _facts(spark)
    n = BROADCAST_IDS + 1
    parties = spark.range(40, 40 + n).select(F.col("id").alias("customer_id")).persist()
    assert parties.count() == n
    found = refresh.facts_of_parties(facts, parties, n)
    found.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    few = refresh.facts_of_parties(facts, spark.range(40, 50).select(F.col("id").alias("customer_id")), 10)
    assert sorted(found.collect()) == sorted(few.collect()) == sorted(facts.where("customer_id >= 40").collect())
    parties.unpersist()


def test_wide_records_are_not_sorted_to_find_their_facts(spark, capsys):
    day = dt.date(2024, 1, 5)
    values = {"customer_name": "Ann", "customer_email": "a@x", "craftsman_name": "Bo", "craftsman_email": "b@x"}
    values |= {"product_name": "cup", "product_description": "blue", "order_created_date": day}
    records = [values | {"order_status": s, "order_completion_date": d} for s, d in (("created", None), ("done", day), ("delivery", day))]
    valid = spark.createDataFrame([tuple(r.get(c) for c in RECORD.fieldNames()) for r in records], RECORD)
    valid = valid.withColumn("product_price", F.lit("9.50").cast(RECORD["product_price"].dataType))
    dims = {}
    for dim in warehouse.DIMENSIONS:
        schema = WAREHOUSE_SCHEMAS[dim.table]
        row = valid.limit(1).withColumn(dim.id_col, F.lit(7)).withColumn("load_dttm", F.lit(None))
        dims[dim.table] = row.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    facts = warehouse.stage_facts(valid, dims, dict.fromkeys(dims, BROADCAST_IDS + 1))
    facts.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert [tuple(r) for r in facts.collect()] == [(7, 7, 7, day, day, "delivery")]


def test_only_anomalous_facts_are_joined_to_their_names(spark, capsys):
    facts = _facts(spark)
    names = {"name": "n", "email": "e", "description": "d", "price": "1", "type": "t"}

    def dimension(table, id_col, n):
        columns = [F.col("id") if f.name == id_col else F.lit(names.get(f.name.split("_")[-1])) for f in WAREHOUSE_SCHEMAS[table]]
        return spark.range(n).select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, WAREHOUSE_SCHEMAS[table])])

    star = warehouse.Star(
        d_customer=dimension("d_customer", "customer_id", 50),
        d_craftsman=dimension("d_craftsman", "craftsman_id", 2),
        d_product=dimension("d_product", "product_id", 2),
        f_order=facts,
    )
    found = quality.status_anomalies(star)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.index("done_without_completion") > plan.rindex("Join")
    assert {(r.anomaly, r.order_status) for r in found.collect()} == {("done_without_completion", "done")}
    assert found.count() == 20


def test_duplicates_across_sources_move_each_record_once(spark, capsys):
    day, price = dt.date(2024, 1, 5), Decimal("9.50")
    values = {"customer_name": "Ann", "customer_email": "a@x", "craftsman_name": "Bo", "craftsman_email": "b@x", "craftsman_id": 1}
    values |= {"product_name": "cup", "product_description": "blue", "product_price": price, "order_created_date": day}
    schema = SOURCE_SCHEMAS["wide_orders"]
    orders = [tuple((values | {"order_id": i}).get(c) for c in schema.fieldNames()) for i in (1, 2, 2)]
    found = quality.cross_source_duplicates(empty_sources(spark).with_tables(wide_orders=spark.createDataFrame(orders, schema)))
    found.explain()
    moves = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line and "product_description" in line]
    assert len(moves) == 1
    assert [(r.n_sources, r.n_order_ids, r.n_records) for r in found.collect()] == [(1, 2, 2)]


def test_tracing_orders_drops_repeats_where_facts_are_compared(spark, capsys):
    day, price = dt.date(2024, 1, 5), Decimal("9.50")
    values = {"customer_name": "Ann", "customer_email": "a@x", "craftsman_name": "Bo", "craftsman_email": "b@x", "craftsman_id": 1}
    values |= {"product_name": "cup", "product_description": "blue", "product_price": price, "order_created_date": day}
    schema = SOURCE_SCHEMAS["wide_orders"]
    rows = [{"order_id": 1}, {"order_id": 2, "order_completion_date": day}, {"order_id": 2, "order_completion_date": day}, {"order_id": 3, "customer_email": None}]
    orders = spark.createDataFrame([tuple((values | r).get(c) for c in schema.fieldNames()) for r in rows], schema)
    found = history.trace_source_orders(empty_sources(spark).with_tables(wide_orders=orders))
    found.explain()
    moves = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert moves and not [line for line in moves if "n_copies" in line]
    outcomes = {(r.order_id, r.n_copies, r.outcome, r.product_name) for r in found.collect()}
    assert outcomes == {(1, 1, "superseded", "cup"), (2, 2, "loaded", "cup"), (3, 1, "rejected", None)}


def test_unique_keys_are_not_gathered_to_find_broken_rules(spark, capsys):
    rows = spark.range(1000).select("id", F.when(F.col("id") > 0, "x").alias("name"))
    broken = violating_rows(rows, ["name"], ["id"])
    broken.explain()
    assert "Join" not in capsys.readouterr().out
    assert [tuple(r) for r in broken.collect()] == [(0, None, ["not_null:name"])]
    twice = violating_rows(rows.union(rows.where("id = 5")), ["name"], ["id"]).where("id > 0")
    assert [tuple(r) for r in twice.collect()] == [(5, "x", ["unique:id"])] * 2


def test_a_large_stored_table_is_not_broadcast_to_merge_into_it(spark, capsys, monkeypatch, tmp_path):
    names = spark.range(1, 41).select("id", F.concat(F.lit("n"), F.col("id")).alias("name"), F.lit("old").alias("city"))
    names.withColumn("load_dttm", F.lit("2024-01-01").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/stored")
    stored = spark.read.parquet(f"{tmp_path}/stored")
    incoming = spark.createDataFrame([("n3", "new"), ("n4", "old"), ("m", "new")], "name string, city string")
    plans = []

    def explained(delta, *args):
        delta.explain()
        plans.append(capsys.readouterr().out)
        return complete_keys(delta, *args)

    monkeypatch.setattr("martwright.operators.merge.complete_keys", explained)

    def merged(current_max):
        result = upsert(stored, incoming, ["name"], ["city"], "id", dt.datetime(2024, 2, 1), current_max=current_max)
        return {(r.name, r.city, r.id) for r in result.table.where("load_dttm > '2024-01-15'").collect()}

    assert merged(40) == {("n3", "new", 3), ("m", "new", 41)}
    assert merged(BROADCAST_IDS + 1) == {("n3", "new", 3), ("m", "new", BROADCAST_IDS + 2)}
    assert "BroadcastExchange" in plans[0] and "BroadcastExchange" not in plans[1]


def test_party_attributes_are_not_broadcast_for_the_report(spark, capsys):
    values = {"customer_address": F.concat(F.lit("house "), F.col("id")), "product_price": F.lit("9.50"), "product_type": F.lit("cups")}
    tables = {}
    for dim in warehouse.DIMENSIONS:
        schema = WAREHOUSE_SCHEMAS[dim.table]
        columns = [F.col("id") if f.name == dim.id_col else values.get(f.name, F.lit(None)) for f in schema]
        tables[dim.table] = spark.range(49).select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, schema)])
    found = report.customer_report(warehouse.Star(f_order=_facts(spark), **tables))
    found.explain()
    plan = capsys.readouterr().out.splitlines()
    collected = [below for line, below in zip(plan, plan[1:]) if "BroadcastExchange" in line]
    assert collected and not [line for line in collected if "customer_address" in line]
    rows = {(r.customer_address, r.count_order, r.top_product_category, r.top_craftsman) for r in found.collect()}
    assert rows == {(f"house {i}", 4, "cups", 1) for i in range(49)}  # customer 49 has orders but no row of its own
