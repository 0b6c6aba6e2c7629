"""The streaming jobs give the batch answer, whatever the batch sizes and restarts.

Landing rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import MONEY
from farebox.sources.tables import PURCHASE_SCHEMA
from farebox.streaming import purchases as streams


def landing_rows():
    base = dt.datetime(2024, 3, 1, 8)
    rows = []
    for i in range(60):
        day = dt.date(2024, 3, 1) + dt.timedelta(days=i % 7)
        loaded = base + dt.timedelta(days=(i % 7) + (5 if i % 9 == 0 else 0), minutes=i)
        origin, dest = ("p1", "p1") if i % 13 == 0 else ("p1", "p2")
        gmv = None if i % 11 == 0 else (float("nan") if i % 17 == 0 else (-1.0 if i % 19 == 0 else 10.0 + i))
        cust = None if i % 10 == 0 else f"c{i % 4}"
        rows.append((f"O{i}", cust, day.isoformat(), "10:00:00", origin, dest, "0", "0", "b1", "0", gmv, 1 + i % 3, loaded))
    rows.append(rows[5])  # an exact repeat
    return rows


def land(spark, folder, rows, chunks):
    df = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    ordered = sorted(rows, key=lambda r: r[-1])
    size = -(-len(ordered) // chunks)
    for k in range(chunks):
        part = ordered[k * size : (k + 1) * size]
        if part:
            spark.createDataFrame(part, PURCHASE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return df


def batch_daily(df, allowed=3):
    valid = streams.valid_rows(df)
    d = F.to_date("purchase_date")
    late = F.datediff(F.to_date("loaded_at"), d) > allowed
    return {
        r["purchase_date"]: r
        for r in valid.groupBy(d.alias("purchase_date"))
        .agg(
            F.count_if(~late).alias("purchases"),
            F.sum(F.when(~late, F.col("_gmv").cast(MONEY))).cast("double").alias("gmv"),
            F.sum(F.when(~late, F.col("tickets"))).cast("bigint").alias("tickets"),
            F.count_if(late).alias("late_rows"),
        )
        .collect()
    }


def test_daily_sales_survive_a_restart(spark, scratch):
    rows = landing_rows()
    landing = os.path.join(scratch, "landing")
    first, rest = rows[:30], rows[30:]
    df = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    land(spark, landing, first, 3)
    streams.run_daily_sales(spark, landing, f"{scratch}/out", max_files_per_trigger=1)
    land(spark, landing, rest, 4)
    out = streams.run_daily_sales(spark, landing, f"{scratch}/out", max_files_per_trigger=2)
    got = {r["purchase_date"]: r for r in out.collect()}
    want = batch_daily(df)
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g["purchases"], g["tickets"], g["late_rows"]) == (w["purchases"], w["tickets"], w["late_rows"])
        assert g["gmv"] == pytest.approx(w["gmv"]) if w["gmv"] is not None else g["gmv"] is None
    late = spark.read.parquet(f"{scratch}/out/late_rows").count()
    assert late == sum(w["late_rows"] for w in want.values())


def test_customer_totals_survive_a_restart(spark, scratch):
    rows = landing_rows()
    landing = os.path.join(scratch, "landing")
    land(spark, landing, rows[:20], 2)
    streams.run_customer_totals(spark, landing, f"{scratch}/out", max_files_per_trigger=1)
    land(spark, landing, rows[20:], 3)
    out = streams.run_customer_totals(spark, landing, f"{scratch}/out", max_files_per_trigger=1)
    got = {r["customer_hash"]: r for r in out.collect()}
    valid = streams.valid_rows(spark.createDataFrame(rows, PURCHASE_SCHEMA))
    want = {
        r["customer_hash"]: r
        for r in valid.groupBy("customer_hash")
        .agg(
            F.count("_gmv").alias("purchases"),
            F.sum("tickets").alias("tickets_total"),
            F.max("loaded_at").alias("last_loaded"),
            F.min(F.to_date("purchase_date")).alias("first_purchase"),
        )
        .collect()
    }
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g["purchases"], g["tickets_total"], g["last_loaded"], g["first_purchase"]) == (
            w["purchases"],
            w["tickets_total"],
            w["last_loaded"],
            w["first_purchase"],
        )
