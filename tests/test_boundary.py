"""The 14-row boundary table: every rule edge of decoding, cleaning, calendar, bins, split and features.

All rows are made up for the test; single letters stand in for hashes.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators import calendar as cal
from farebox.operators import cleaning, reports
from farebox.plans.layers import Layers
from farebox.sources.tables import HOLIDAY_SCHEMA, PURCHASE_SCHEMA

ROWS = """\
L01,b,2019-12-20,05:59:59,X,Y,0,0,m,0,100.0,1
L02,b,2019-12-25,06:00:00,X,Y,Y,X,m,m,200.0,2
L03,a,2020-03-10,11:59:59,Y,Z,0,0,n,0,50.0,3
L04,a,2020-03-11,12:00:00,Y,X,W,Y,m,n,150.0,4
L05,b,2020-04-04,18:00:00,X,Z,0,0,n,0,100.0,6
L06,c,2020-04-05,25:61:00,Z,X,0,0,n,0,80.0,101
L07,a,2020-05-05,17:59:59,X,Y,0,0,m,0,60.0,1
L08,c,2020-05-06,00:00:00,Z,Y,0,0,n,0,70.0,5
L09,d,2023-05-05,23:59:59,X,Y,0,0,m,0,,1
L10,d,2023-05-06,09:00:00,Y,X,0,0,m,0,90.0,100
L11,e,2020-01-15,10:00:00,X,X,0,0,m,0,0.0,1
L12,e,2020-01-16,10:00:00,X,X,0,0,m,0,10.0,1
L13,e,2020-01-17,10:00:00,X,Y,Y,Z,m,m,10.0,2
L14,e,2020-01-18,10:00:00,X,Y,Y,X,m,m,10.0,1"""

# Made-up national holidays around the rows, plus one optional day.
HOLIDAYS = [
    ("2019-12-25", "Christmas Day", "national"),
    ("2020-01-01", "New Year", "national"),
    ("2020-02-25", "Carnival Tuesday", "optional"),
    ("2020-04-10", "Good Friday", "national"),
    ("2020-04-21", "Founders Day", "national"),
    ("2020-05-01", "Labour Day", "national"),
    ("2020-05-01", "Labour Day", "national"),
    ("2023-01-01", "New Year", "national"),
]


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("boundary"))
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i, line in enumerate(ROWS.splitlines()):
        f = line.split(",")
        gmv = float(f[10]) if f[10] else None
        rows.append((*f[:10], gmv, int(f[11]), base + dt.timedelta(hours=i)))
    spark.createDataFrame(rows, PURCHASE_SCHEMA).coalesce(1).write.parquet(f"{folder}/purchases.parquet")
    hol = [(dt.date.fromisoformat(d), n, k) for d, n, k in HOLIDAYS]
    spark.createDataFrame(hol, HOLIDAY_SCHEMA).write.parquet(f"{folder}/holidays.parquet")
    return Layers(spark, folder, test_size=2, val_size=2)


def by_order(df, *cols):
    return {r["order_id"]: (r[cols[0]] if len(cols) == 1 else tuple(r[c] for c in cols)) for r in df.collect()}


def test_codes_follow_first_appearance_and_code_point_order(layers):
    d = {(r["code_domain"], r["hash"]): r["code"] for r in layers.dictionary().collect()}
    assert [d[("city", h)] for h in "XYZW"] == [0, 1, 2, 3]
    assert [d[("carrier", h)] for h in "mn"] == [0, 1]
    c = {r["customer_hash"]: r["customer_id"] for r in layers.customer_codes().collect()}
    assert c == {h: f"Cliente_{i}" for i, h in enumerate("abcde")}


def test_each_row_counts_under_its_first_broken_rule(layers):
    reasons = by_order(layers.flagged(), "reject_reason")
    assert [reasons[f"L{i}"] for i in range(11, 15)] == cleaning.RULES
    assert reasons["L09"] is None
    audit = {r["reason"]: r["n"] for r in cleaning.cleaning_audit(layers.flagged()).collect()}
    assert audit == {**{r: 1 for r in cleaning.RULES}, "total_removed": 4, "total_kept": 10}


def test_regime_holiday_and_bins(layers):
    s = layers.silver()
    regime = by_order(s, "regime")
    assert (regime["L03"], regime["L04"], regime["L09"], regime["L10"]) == (
        "pre-covid",
        "durante-covid",
        "durante-covid",
        "pos-covid",
    )
    flags = by_order(s, "is_holiday", "pre_holiday_5d")
    assert flags["L02"] == (1, 1)
    assert flags["L01"][1] == 1 and flags["L06"][1] == 1 and flags["L05"][1] == 0
    bins = by_order(s, "hour", "day_part", "ticket_band")
    assert bins["L06"] == (None, None, None)
    assert bins["L01"] == (5, "Madrugada", "1 Ticket") and bins["L02"] == (6, "Manhã", "2 Tickets")
    assert bins["L04"][1] == "Tarde" and bins["L05"][1] == "Noite" and bins["L10"][2] == "6+ Tickets"
    legs = by_order(s, "same_carrier", "mirrored_route", "return_route")
    assert legs["L02"][:2] == (1, 1) and legs["L04"][:2] == (0, 0)
    assert legs["L01"][2] == "Sem Volta"


def test_split_and_cutoff(layers):
    split = by_order(layers.silver(), "split")
    assert [split[f"L{i:02d}"] for i in range(1, 11)] == ["train"] * 6 + ["val"] * 2 + ["test"] * 2
    nxt = cal.next_holiday(layers.cutoff(), cal.holiday_calendar(layers.table("holidays"))).first()
    assert nxt["cutoff"] == dt.date(2020, 4, 5) and nxt["days_to_next"] == 5


def test_routes(layers):
    p = reports.route_pareto(layers.train()).first()
    assert (p["routes_80"], p["routes"]) == (3, 5)
    from farebox.plans.layers import route_popularity

    pop = by_order(route_popularity(layers.split("train"), layers.silver()), "route_popularity")
    assert pop["L07"] == 2 and pop["L08"] == 0


def test_customer_features(layers):
    gold = {r["customer_id"]: r for r in layers.gold().collect()}
    a, b, c = gold["Cliente_0"], gold["Cliente_1"], gold["Cliente_2"]
    assert (a["gmv_total"], a["purchases"], a["recency_days"], a["lifetime_days"]) == (200.0, 2, 25, 1)
    assert (a["holiday_share"], a["round_trip_share"], a["loyalty_score"], a["modal_regime"]) == (
        0.0,
        0.0,
        0.75,
        "durante-covid",
    )
    assert (b["gmv_total"], b["purchases"], b["recency_days"], b["lifetime_days"]) == (400.0, 3, 1, 106)
    assert (b["holiday_share"], b["round_trip_share"], b["loyalty_score"], b["modal_regime"]) == (
        0.6667,
        0.3333,
        0.75,
        "pre-covid",
    )
    assert (c["gmv_total"], c["purchases"], c["recency_days"], c["lifetime_days"], c["holiday_share"]) == (
        80.0,
        1,
        0,
        0,
        1.0,
    )
    assert c["loyalty_score"] == 1.0


def test_mean_interval(layers):
    from farebox.operators import customers

    nxt = cal.next_holiday(layers.cutoff(), cal.holiday_calendar(layers.table("holidays"))).select(
        F.col("days_to_next").alias("days_to_next_holiday")
    )
    t = {r["customer_id"]: r for r in customers.timing_features(layers.gold(), layers.train(), nxt).collect()}
    assert t["Cliente_0"]["mean_interval_days"] == 1.0
    assert t["Cliente_1"]["mean_interval_days"] == 53.0
    assert t["Cliente_2"]["mean_interval_days"] == 9999.0
    assert t["Cliente_1"]["days_to_next_holiday"] == 5
