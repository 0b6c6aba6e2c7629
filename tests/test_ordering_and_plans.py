"""Global positions equal a brute-force numbering under any partitioning; plans stay in the JVM."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators import encoding, ordering
from farebox.operators.partitioning import right_size
from farebox.plans.layers import Layers


def test_ordinal_matches_row_number_under_any_partitioning(spark):
    rnd = random.Random(1)
    rows = [(dt.date(2024, 1, 1 + rnd.randrange(5)), "".join(rnd.choice("AB9") for _ in range(3)), rnd.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "purchase_date date, order_id string, v double")
    order = [F.col("purchase_date"), F.col("order_id"), F.col("v")]
    want = {(r["purchase_date"], r["order_id"], r["v"]): r["rn"] for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order)) - 1).collect()}
    for parts in (1, 3, 16):
        got = ordering.ordinal(df.repartition(parts), order, [F.col("purchase_date"), F.substring("order_id", 1, 1)])
        assert {(r["purchase_date"], r["order_id"], r["v"]): r["row_number"] for r in got.collect()} == want


def test_temporal_split_sizes(spark):
    rows = [(dt.date(2024, 1, 1 + i % 9), f"K{i:03d}", dt.datetime(2024, 2, 1)) for i in range(97)]
    df = spark.createDataFrame(rows, "purchase_date date, order_id string, loaded_at timestamp_ntz")
    counts = {r["split"]: r["count"] for r in ordering.temporal_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 97 - 19 - 9, "val": 9, "test": 19}
    big = {r["split"]: r["count"] for r in ordering.temporal_split(df, 90, 20).groupBy("split").count().collect()}
    assert big == {"test": 90, "val": 7}
    zero = {r["split"]: r["count"] for r in ordering.temporal_split(df, 0, 10).groupBy("split").count().collect()}
    assert zero == {"train": 87, "val": 10}
    numbered = ordering.temporal_split(df).orderBy("row_number").collect()
    order = {"train": 0, "val": 1, "test": 2}
    assert all(order[a["split"]] <= order[b["split"]] for a, b in zip(numbered, numbered[1:]))


def test_customer_codes_are_dense_ranks_in_code_point_order(spark):
    hashes = ["b", "B", "a", "ab", None, "Z", "b", "é", "0"]
    df = spark.createDataFrame([(h,) for h in hashes], "customer_hash string")
    got = {r["customer_hash"]: r["customer_id"] for r in encoding.customer_codes(df).collect()}
    distinct = sorted({h for h in hashes if h is not None})
    assert got == {**{h: f"Cliente_{i}" for i, h in enumerate(distinct)}, None: "Cliente_-1"}


def test_seeded_sample_is_exact_and_nested(spark):
    df = spark.createDataFrame([(f"Cliente_{i}",) for i in range(300)], "customer_id string")
    small = {r["customer_id"] for r in ordering.seeded_sample(df, size=50).collect()}
    large = ordering.seeded_sample(df.repartition(7), size=120).collect()
    assert len(small) == 50 and len(large) == 120
    assert small <= {r["customer_id"] for r in large}
    assert sorted(r["sample_rank"] for r in large) == list(range(1, 121))


def test_silver_and_gold_plans_have_no_python_and_no_global_window_over_rows(spark, data_root):
    ly = Layers(spark, f"{data_root}/sf0.001")
    from farebox.operators import customers
    from farebox.plans.layers import enrich

    for df in (enrich(ly.clean(), ly.table("holidays")), customers.customer_table(ly.train(), ly.cutoff())):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan or "Window" not in plan.split("SinglePartition")[0][-200:]


def test_dictionary_order_ignores_the_session_time_zone(spark):
    from farebox.sources.tables import PURCHASE_SCHEMA

    # Landing times inside a daylight-saving gap, made up for the test.
    times = [dt.datetime(2024, 3, 10, 1, 59), dt.datetime(2024, 3, 10, 3, 0), dt.datetime(2024, 3, 10, 2, 30)]
    rows = [(f"K{i}", "c", "2024-03-10", None, f"p{i}", "q", "0", "0", "b", "0", 1.0, 1, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r["hash"]: r["code"] for r in encoding.dictionary_fit(df).where(F.col("code_domain") == "city").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (got["p0"], got["p2"], got["p1"]) == (0, 1, 2)


def test_route_pareto_matches_a_running_sum_over_every_route(spark):
    from farebox.operators import reports

    rnd = random.Random(4)
    rows = [(f"R{rnd.randrange(60):02d}",) for _ in range(2000)] + [("R00",)] * 300
    train = spark.createDataFrame(rows, "route string")
    counts = sorted(((r["n"], r["route"]) for r in reports.route_counts(train).collect()), key=lambda x: (-x[0], x[1]))
    total, cum, want = sum(n for n, _ in counts), 0, 0
    for n, _ in counts:
        cum += n
        want += cum / total <= 0.8
    for thr in (0.8, 0.5, 1.0, 0.0):
        got = reports.route_pareto(train, thr).first()
        cum, expect = 0, 0
        for n, _ in counts:
            cum += n
            expect += cum / total <= thr
        assert (got["routes_80"], got["routes"]) == (expect, len(counts))
    assert reports.route_pareto(train).first()["routes_80"] == want


def test_column_kinds_and_csv_reader(spark, scratch):
    from farebox.operators import profiling
    from farebox.sources.tables import read_purchase_csv

    df = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1), 2.0)], "n bigint, s string, d date, x double")
    assert profiling.columns_by_kind(df, "numeric", exclude=["x"]) == ["n"]
    assert profiling.columns_by_kind(df, "date") == ["d"] and profiling.columns_by_kind(df, "categorical") == ["s"]
    assert [r["kind"] for r in profiling.column_kinds(df).collect()] == ["numeric", "categorical", "date", "numeric"]
    # A made-up CSV file with a quoted comma.
    with open(f"{scratch}/p.csv", "w") as f:
        f.write("order_id,customer_hash,purchase_date,purchase_time,origin_hash,destination_hash,return_origin_hash,return_destination_hash,carrier_hash,return_carrier_hash,gmv,tickets\n")
        f.write('A1,"c,1",2024-01-01,10:00:00,p,q,0,0,b,0,12.5,2\n')
    row = read_purchase_csv(spark, f"{scratch}/p.csv").first()
    assert row["customer_hash"] == "c,1" and row["gmv"] == 12.5 and row["tickets"] == 2
    assert profiling.preview_rows(df, 1, "n").count() == 1


def test_busy_days_are_split_by_as_much_of_the_code_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(ordering, "DAY_ROWS", 3)  # so that a few rows make a busy day
    rows = [(dt.date(2020, 1, 1 + (k % 7 == 0)), f"{k * 7919 % 1300:04d}", dt.datetime(2020, 1, 1)) for k in range(900)]
    table = spark.createDataFrame(rows, "purchase_date date, order_id string, loaded_at timestamp_ntz")
    found = ordering.with_time_position(table.repartition(5), total="n").orderBy("row_number").collect()
    assert [(r["purchase_date"], r["order_id"]) for r in found] == sorted(r[:2] for r in rows)
    assert [r["row_number"] for r in found] == list(range(900)) and found[0]["n"] == 900


def test_train_rows_are_stored_once_until_they_are_published(spark, data_root, scratch):
    ly = Layers(spark, f"{data_root}/sf0.001", test_size=100, val_size=100)  # sizes of its own, so that its layers are new
    looked_up = ly.train()
    assert not ly.ws.has_layer("train")
    published = ly.train(f"{scratch}/train")
    assert sorted(looked_up.columns) == sorted(published.columns)
    assert looked_up.exceptAll(published.select(looked_up.columns)).count() == 0 and looked_up.count() == published.count()


def test_packed_keys_differ_as_their_texts_do(spark):
    texts = ["00ff", "00FF", "0ff", "ff", "", "x", "c,1", "é"]  # made-up contacts, some of them no hexadecimal numbers
    keys = [bytes(r[0]) for r in spark.createDataFrame([(t,) for t in texts], "t string").select(encoding.packed(F.col("t"))).collect()]
    assert len(set(keys)) == len(texts) and len(keys[0]) == 3


def test_contacts_travel_once_to_get_their_codes(spark, scratch):
    hashes = ["00ff", "00FF", "a", "ab12", "ab12", "", None, "é"]  # made-up contacts
    spark.createDataFrame([(h,) for h in hashes], "customer_hash string").write.parquet(f"{scratch}/contacts")
    codes = encoding.customer_code_table(spark.read.parquet(f"{scratch}/contacts"))
    known = sorted({h for h in hashes if h is not None})
    assert {r["customer_hash"]: r["customer_id"] for r in codes.collect()} == {**{h: f"Cliente_{i}" for i, h in enumerate(known)}, None: "Cliente_-1"}
    final = codes._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final


def test_iterative_fits_use_every_core_once_there_are_enough_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    parts = [right_size(spark.range(0, n, 1, 4 * cores)).rdd.getNumPartitions() for n in (20_000, 25_000 * cores, 250_000 * (cores + 1))]
    assert parts == [1, cores, cores + 1]
