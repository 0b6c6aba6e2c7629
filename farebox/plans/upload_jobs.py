"""Jobs that take newly uploaded files into the bronze and silver layers, each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import nan_to_null, regime
from farebox.operators import calendar as cal
from farebox.operators import cleaning, encoding, refresh
from farebox.plans.layers import Layers, add_hour_bands, add_route_labels
from farebox.plans.workspace import new_folder
from farebox.sources.commits import CommitLog, Run
from farebox.sources.tables import PURCHASE_COLUMNS
from farebox.sources.uploads import checked_lines

PLACE = ["file_name", "line_no"]
SILVER_COLUMNS = [
    *PLACE,
    "order_id",
    "customer_hash",
    "purchase_date",
    "purchase_time",
    "origin",
    "destination",
    "return_origin",
    "return_destination",
    "carrier",
    "return_carrier",
    "gmv",
    "tickets",
    "loaded_at",
    "regime",
    "is_weekend",
    "is_holiday",
    "pre_holiday_5d",
    "hour",
    "day_part",
    "ticket_band",
    "route",
    "return_route",
    "carrier_pair",
    "same_carrier",
    "mirrored_route",
]


def _parse_new_files(log: CommitLog, run: Run, lines: DataFrame) -> DataFrame | None:
    """Parse the lines of files that no committed run has taken, once, into the run's ``lines``; nothing if there are none."""
    done = log.table("files")
    new = lines if done is None else lines.join(done, "file_name", "left_anti")
    if run.write("files", new.select("file_name").distinct()).isEmpty():
        return None
    return run.write("lines", checked_lines(new))


def _valid(checked: DataFrame) -> DataFrame:
    return checked.where("reason is null").select(*PURCHASE_COLUMNS, *PLACE)


def _upload_log(spark: SparkSession, folder: str, root: str | None) -> CommitLog:
    """The log under ``root``, or one that this session keeps for the folder."""
    return CommitLog(spark, root or Layers(spark, folder).ws.value("upload_root", lambda: new_folder(spark, "uploads")))


def _ingested(spark: SparkSession, folder: str, root: str | None) -> DataFrame:
    log = _upload_log(spark, folder, root)
    run = log.begin()
    if _parse_new_files(log, run, Layers(spark, folder).table("upload_lines")) is not None:
        log.commit(run)
    found = log.table("lines")
    return found if found is not None else checked_lines(Layers(spark, folder).table("upload_lines").where("false"))


def bronze_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Take new upload files into the tables under ``root``; returns all valid lines as typed purchases.

    Valid and invalid lines come from one parse and become visible together, and a
    file that was taken before, in this session or another, adds nothing.
    """
    return _valid(_ingested(spark, folder, root))


def upload_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Take new upload files as ``bronze_ingest`` does; returns all invalid lines with the first reason they fail."""
    return _ingested(spark, folder, root).where("reason is not null").select(*PLACE, "reason", "line")


def silver_append_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Decode, clean and enrich the purchases of new upload files and append them to the silver table under ``root``.

    One commit makes the run's parsed lines (quarantined ones included), the
    extended dictionary, the count of removed rows and the silver rows visible
    together. Codes of the saved dictionary never change. Holidays count within the
    years of the run's own purchases. Returns the whole silver table.
    """
    ly = Layers(spark, folder)
    log = CommitLog(spark, root or new_folder(spark, "silver_append"))
    run = log.begin()
    checked = _parse_new_files(log, run, ly.table("upload_lines"))
    if checked is not None:
        rows = _valid(checked)
        saved = log.latest("dictionary")
        dictionary = run.write("dictionary", encoding.dictionary_extend(saved if saved is not None else ly.table("hash_codes"), rows.select(*PURCHASE_COLUMNS)))
        typed = rows.withColumns({"purchase_date": F.to_date("purchase_date", "yyyy-MM-dd"), "gmv": nan_to_null("gmv")})
        decoded = encoding.apply_dictionary(typed, dictionary)
        flagged = run.write("decoded", cleaning.with_reject_reason(decoded))
        run.write("cleaning_audit", cleaning.cleaning_audit(flagged))
        clean = flagged.where("reject_reason is null").withColumn("regime", regime("purchase_date"))
        calendar = cal.calendar_in_data_years(cal.holiday_calendar(ly.table("holidays")), clean)
        run.write("silver", add_route_labels(add_hour_bands(cal.add_calendar(clean, calendar))).select(*SILVER_COLUMNS))
        log.commit(run)
    return log.table("silver")


def _customer_state(log: CommitLog) -> DataFrame:
    """The newest totals of every contact, marked if the last run refreshed them."""
    newest = log.table("totals").groupBy("customer_hash").agg(F.max_by(F.struct("run", *refresh.TOTALS), "run").alias("t"))
    last = F.col("run") == F.lit(len(log.runs()) - 1)
    refreshed = (last & (F.col("run") > 0)).cast("int").alias("refreshed")
    return newest.select("customer_hash", "t.*").where("bookings > 0").select("customer_hash", *refresh.TOTALS, refreshed)


def customer_refresh_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the customer totals under ``root`` up to date with new upload files; returns the whole table.

    The first run counts all purchases. After that, a run stores the bookings that its
    files add or change and the new totals of the contacts whom these concern, in one
    commit. A file that was taken before changes nothing. ``refreshed`` marks the
    contacts of the last run.
    """
    ly = Layers(spark, folder)
    log = CommitLog(spark, root or new_folder(spark, "customer_refresh"))
    if not log.runs():
        run = log.begin()
        delivered = {"uploaded": F.lit(0), "file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")}
        run.write("files", spark.createDataFrame([], "file_name string"))
        bookings = run.write("bookings", refresh.newest_versions(ly.raw().withColumns(delivered)))
        run.write("totals", refresh.contact_totals(bookings).withColumn("run", F.lit(0)))
        log.commit(run)
    run, number = log.begin(), len(log.runs())
    checked = _parse_new_files(log, run, ly.table("upload_lines"))
    if checked is not None:
        stored = refresh.newest_versions(log.table("bookings"))
        changed = run.write("changed", refresh.changed_bookings(stored, _valid(checked).withColumn("uploaded", F.lit(1))))
        contacts = run.write("contacts", refresh.touched_contacts(changed))
        new = run.write("bookings", changed.drop("before"))
        bookings = refresh.newest_versions(log.table("bookings").unionByName(new))
        run.write("totals", refresh.refreshed_totals(bookings, contacts).withColumn("run", F.lit(number)))
        log.commit(run)
    return _customer_state(log)
