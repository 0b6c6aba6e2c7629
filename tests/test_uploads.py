"""Upload parsing, quarantine, exactly-once bronze append and the current-state merge.

Every CSV line here is made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.plans import jobs
from farebox.sources import uploads
from farebox.sources.current_state import CurrentState
from farebox.sources.tables import PURCHASE_COLUMNS, PURCHASE_SCHEMA, UPLOAD_SCHEMA

HEADER = uploads.HEADER
GOOD = "A1,c1,2024-08-01,10:00:00,p1,p2,0,0,b1,0,10.50,2"
LINES = [
    "﻿" + HEADER + "\r",
    GOOD,
    '"A2","c2","2024-08-02","11:00:00","p1","p2","p2","p1","b1","b1","1234.5","3"',
    '"A3","he said ""hi"", twice","2024-08-03",,p1,p2,0,0,b1,0,NaN,+1',
    "",
    HEADER,
    "A4,c1,2024-02-30,10:00:00,p1,p2,0,0,b1,0,1.0,1",
    "A5,c1,01/08/2024,10:00:00,p1,p2,0,0,b1,0,1.0,1",
    'A6,c1,2024-08-01,10:00:00,p1,p2,0,0,b1,0,"12,50",1',
    "A7,c1,2024-08-01,10:00:00,p1,p2,0,0,b1,0,1.0,2.0",
    "A8,c1,2024-08-01,10:00:00,p1,p2,0,0,b1,0,1.0,two",
    "A9,c1,2024-08-01,10:00:00,p1,p2,0,0,b1,0,1.0",
    "A10,c1,2024-08-01,10:00:00,p1,p2,0,0,b1,0,1.0,1,extra",
    '"A11,c1,2024-08-01,10:00:00,p1,p2,0,0,b1,0,1.0,1',
    ",c1,2024-08-01,10:00:00,p1,p2,0,0,b1,0,1.0,1",
    "x" * 3000,
    "A12,c1,2024-08-01,10:00:00,p1,p2,0,0,b1,0,-3,1\r",
]
EXPECTED_REASONS = {
    7: "bad_date",
    8: "bad_date",
    9: "bad_gmv",
    10: "bad_tickets",
    11: "bad_tickets",
    12: "field_count",
    13: "field_count",
    14: "field_count",
    15: "missing_order_id",
    16: "field_count",
}
RECEIVED = dt.datetime(2025, 1, 2, 3, 4, 5)


def lines_frame(spark, name="incoming/f1.csv", lines=LINES):
    return spark.createDataFrame([(name, RECEIVED, i + 1, t) for i, t in enumerate(lines)], UPLOAD_SCHEMA)


def test_valid_lines_become_typed_rows(spark):
    rows = {r["order_id"]: r for r in uploads.bronze_ingest(lines_frame(spark)).collect()}
    assert set(rows) == {"A1", "A2", "A3", "A12"}
    assert rows["A1"]["gmv"] == 10.5 and rows["A1"]["tickets"] == 2 and rows["A1"]["loaded_at"] == RECEIVED
    assert rows["A2"]["return_carrier_hash"] == "b1" and rows["A2"]["gmv"] == 1234.5
    assert rows["A3"]["customer_hash"] == 'he said "hi", twice'
    assert rows["A3"]["purchase_time"] is None and rows["A3"]["tickets"] == 1
    assert rows["A3"]["gmv"] != rows["A3"]["gmv"]  # NaN is kept as NaN
    assert rows["A12"]["tickets"] == 1 and rows["A12"]["gmv"] == -3.0 and rows["A12"]["line_no"] == 17


def test_quarantine_gives_the_first_failing_reason_and_the_original_line(spark):
    q = {r["line_no"]: r for r in uploads.upload_quarantine(lines_frame(spark)).collect()}
    assert {k: v["reason"] for k, v in q.items()} == EXPECTED_REASONS
    assert q[9]["line"] == LINES[8]


def test_every_line_is_accounted_for_once(spark):
    parsed = uploads.parse_lines(lines_frame(spark))
    valid = parsed.where(F.col("reason").isNull()).count()
    bad = parsed.where(F.col("reason").isNotNull()).count()
    skipped = 3  # the header twice and the empty line
    assert valid + bad + skipped == len(LINES)


def base_purchases(spark):
    rows = [
        ("A1", "c9", "2024-07-01", "09:00:00", "p1", "p2", "0", "0", "b1", "0", 5.0, 1, dt.datetime(2024, 7, 1, 9)),
        ("B1", "c8", "2024-07-02", "09:00:00", "p1", "p3", "0", "0", "b2", "0", 7.0, 1, dt.datetime(2024, 7, 2, 9)),
        ("B1", "c8", "2024-07-02", "09:00:00", "p1", "p3", "0", "0", "b2", "0", 6.0, 1, dt.datetime(2024, 7, 3, 9)),
    ]
    return spark.createDataFrame(rows, PURCHASE_SCHEMA)


def test_bronze_append_runs_exactly_once(spark, scratch):
    store = uploads.BronzeStore(spark, scratch, base_purchases(spark))
    ingested = uploads.bronze_ingest(lines_frame(spark))
    assert store.append(ingested, "b1") == 1
    assert store.table().count() == 3 + 4
    assert store.append(ingested, "b2") == 0
    assert store.table().count() == 3 + 4


def test_a_second_commit_under_one_batch_id_keeps_the_first(spark, scratch):
    store = uploads.BronzeStore(spark, scratch, base_purchases(spark))
    first = uploads.bronze_ingest(lines_frame(spark, "incoming/a.csv"))
    assert store.append(first, "upload") == 1
    both = first.unionByName(uploads.bronze_ingest(lines_frame(spark, "incoming/b.csv")))
    assert store.append(both, "upload") == 1
    assert store.table().count() == 3 + 4 + 4


def test_very_long_fields_and_doubled_line_ends(spark):
    long = "x" * 100_000
    lines = [
        GOOD.replace("c1", f'"{long}"'),
        GOOD + "\r\r",  # one CR belongs to the line end, the other to the last field
        "," * 50_000,
        '"' + '""' * 50_000,
    ]
    parsed = {r["line_no"]: r for r in uploads.parse_lines(lines_frame(spark, lines=lines)).select("line_no", "reason", "_f_customer_hash").collect()}
    assert parsed[1]["reason"] is None and parsed[1]["_f_customer_hash"] == long
    assert [parsed[k]["reason"] for k in (2, 3, 4)] == ["bad_tickets", "field_count", "field_count"]


def test_a_batch_stopped_before_its_commit_is_invisible_and_redone(spark, scratch):
    store = uploads.BronzeStore(spark, scratch, base_purchases(spark))
    ingested = uploads.bronze_ingest(lines_frame(spark))
    # A stop after the rows were written but before the manifest entry.
    ingested.write.mode("overwrite").parquet(f"{scratch}/batches/batch_id=stopped")
    assert store.table().count() == 3
    store.append(ingested, "again")
    assert store.table().count() == 3 + 4


def test_latest_merge_keeps_the_newest_version_and_is_idempotent(spark, scratch):
    state = CurrentState(spark, scratch, "order_id", PURCHASE_COLUMNS, [F.col("loaded_at"), F.col("_source"), F.col("file_name"), F.col("line_no")])
    base = base_purchases(spark).withColumns(
        {"_source": F.lit(0), "file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")}
    )
    state.upsert(base)
    got = {r["order_id"]: r["gmv"] for r in state.table().collect()}
    assert got == {"A1": 5.0, "B1": 6.0}
    upload = uploads.bronze_ingest(lines_frame(spark)).withColumn("_source", F.lit(1))
    state.upsert(upload)
    state.upsert(upload)
    got = {r["order_id"]: r["gmv"] for r in state.table().collect()}
    assert got["A1"] == 10.5 and got["B1"] == 6.0 and len(got) == 5


def test_upload_wins_a_tie_on_landing_time(spark, scratch):
    state = CurrentState(spark, scratch, "order_id", PURCHASE_COLUMNS, [F.col("loaded_at"), F.col("_source"), F.col("file_name"), F.col("line_no")])
    tie = [("A1", "c1", "2024-08-01", None, "p1", "p2", "0", "0", "b1", "0", 99.0, 1, RECEIVED)]
    base = spark.createDataFrame(tie, PURCHASE_SCHEMA).withColumns(
        {"_source": F.lit(0), "file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")}
    )
    state.upsert(base)
    state.upsert(uploads.bronze_ingest(lines_frame(spark)).withColumn("_source", F.lit(1)))
    got = {r["order_id"]: r["gmv"] for r in state.table().collect()}
    assert got["A1"] == 10.5


def test_bronze_append_job_on_a_folder(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = jobs.bronze_append(spark, folder)
    raw = spark.read.parquet(f"{folder}/purchases.parquet").count()
    valid = uploads.bronze_ingest(spark.read.parquet(f"{folder}/upload_lines.parquet")).count()
    assert out.count() == raw + valid
    latest = jobs.purchases_latest_merge(spark, folder)
    assert latest.count() == out.select("order_id").distinct().count()
