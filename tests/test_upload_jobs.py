"""Uploaded files reach bronze and silver once, as a whole or not at all. The files are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.plans import upload_jobs
from farebox.sources.commits import CommitLog
from farebox.sources.tables import DICTIONARY_SCHEMA, HOLIDAY_SCHEMA, UPLOAD_SCHEMA
from farebox.sources.uploads import HEADER

FILES = {
    "a.csv": [
        HEADER,
        "o1,c1,2024-12-24,10:00:00,p1,p2,0,0,b1,0,10.5,1",
        "o2,c2,2024-06-01,25:00:00,p1,new,new,p9,b1,b2,NaN,2",
        "o3,c2,2024-06-01,10:00:00,p1,p1,0,0,b1,0,10,1",
        "too,few",
    ],
    "b.csv": [HEADER, "o1,c1,2024-12-25,07:30:00,newer,p2,0,0,b1,0,9,1", "o5,c1,2024-02-30,07:30:00,p1,p2,0,0,b1,0,9,1"],
}


def put_folder(spark, folder: str, names: list[str]) -> str:
    """A folder of tables in which the named files have arrived."""
    lines = [(n, dt.datetime(2025, 1, 1), k, line) for n in names for k, line in enumerate(FILES[n], 1)]
    spark.createDataFrame(lines, UPLOAD_SCHEMA).write.parquet(f"{folder}/upload_lines.parquet")
    codes = [("city", "p1", 0), ("city", "p2", 7), ("carrier", "b1", 3)]
    spark.createDataFrame(codes, DICTIONARY_SCHEMA).write.parquet(f"{folder}/hash_codes.parquet")
    spark.createDataFrame([(dt.date(2024, 12, 25), "Christmas Day", "national")], HOLIDAY_SCHEMA).write.parquet(f"{folder}/holidays.parquet")
    return folder


def test_silver_grows_by_new_files_only(spark, scratch):
    first, both = put_folder(spark, f"{scratch}/1", ["a.csv"]), put_folder(spark, f"{scratch}/2", ["a.csv", "b.csv"])
    root = f"{scratch}/silver"
    rows = {r["order_id"]: r for r in upload_jobs.silver_append_job(spark, first, root).collect()}
    assert set(rows) == {"o1"}  # o2 returns elsewhere, o3 ends where it began
    o1 = rows["o1"]
    assert (o1["origin"], o1["destination"], o1["carrier"], o1["route"]) == ("Cidade_0", "Cidade_7", "Empresa_3", "Cidade_0 -> Cidade_7")
    assert (o1["pre_holiday_5d"], o1["is_holiday"], o1["hour"], o1["line_no"]) == (1, 0, 10, 2)
    again = upload_jobs.silver_append_job(spark, both, root)
    assert again.count() == 2 and again.where("file_name = 'b.csv'").first()["origin"] == "Cidade_10"
    assert upload_jobs.silver_append_job(spark, both, root).count() == 2
    log = CommitLog(spark, root)
    assert len(log.runs()) == 2
    codes = {(r["code_domain"], r["hash"]): r["code"] for r in log.latest("dictionary").collect()}
    assert codes == {("city", "p1"): 0, ("city", "p2"): 7, ("city", "new"): 8, ("city", "p9"): 9, ("city", "newer"): 10, ("carrier", "b1"): 3, ("carrier", "b2"): 4}
    assert log.table("lines").where("reason is not null").count() == 2
    audit = {}
    for r in log.table("cleaning_audit").collect():
        audit[r["reason"]] = audit.get(r["reason"], 0) + r["n"]
    assert audit["same_endpoints"] == 1 and audit["total_kept"] == 2


@pytest.mark.parametrize("stop_after", ["files", "lines", "dictionary", "decoded", "cleaning_audit", "silver"])
def test_a_stop_between_two_tables_leaves_nothing_visible(spark, scratch, monkeypatch, stop_after):
    folder, root = put_folder(spark, f"{scratch}/in", ["a.csv", "b.csv"]), f"{scratch}/out"
    write = upload_jobs.Run.write

    def stopping(run, table, rows):
        found = write(run, table, rows)
        if table == stop_after:
            raise KeyboardInterrupt
        return found

    with monkeypatch.context() as m:
        m.setattr(upload_jobs.Run, "write", stopping)
        with pytest.raises(KeyboardInterrupt):
            upload_jobs.silver_append_job(spark, folder, root)
    assert CommitLog(spark, root).table("silver") is None
    assert upload_jobs.silver_append_job(spark, folder, root).count() == 2


def test_bronze_and_quarantine_share_a_parse_and_take_files_once(spark, scratch):
    folder, root = put_folder(spark, f"{scratch}/in", ["a.csv", "b.csv"]), f"{scratch}/out"
    assert upload_jobs.bronze_ingest(spark, folder, root).count() == 4
    bad = {(r["file_name"], r["line_no"]): (r["reason"], r["line"]) for r in upload_jobs.upload_quarantine(spark, folder, root).collect()}
    assert bad == {("a.csv", 5): ("field_count", "too,few"), ("b.csv", 3): ("bad_date", FILES["b.csv"][2])}
    assert upload_jobs.bronze_ingest(spark, folder, root).count() == 4
    assert len(CommitLog(spark, root).runs()) == 1
