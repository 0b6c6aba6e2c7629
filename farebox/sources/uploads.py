"""CSV uploads: line-level parsing and validation, quarantine, exactly-once bronze append.

Uploaded files arrive as a table of text lines. Every line is tokenised with
one regular expression inside the JVM (no Python per line): a field is either
wholly double-quoted, with ``""`` for a quote, or unquoted text without
commas that does not start with a quote. A line that is not a sequence of such
fields (unbalanced quotes, a stray leading quote) fails the field count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.tables import PURCHASE_COLUMNS, PURCHASE_SCHEMA

CSV_COLUMNS = PURCHASE_COLUMNS[:12]
HEADER = ",".join(CSV_COLUMNS)
# Reasons a line is quarantined, in the order they are checked.
REASONS = ["field_count", "missing_order_id", "bad_date", "bad_gmv", "bad_tickets"]

# Possessive repeats: a field has one reading only, and a long one needs no deep stack.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'
_LINE = rf"^(?:(?:{_FIELD}),)*+\z"
_TOKEN = rf"({_FIELD}),"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    text = F.when(quoted, inner).otherwise(field)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def normalise_lines(lines: DataFrame) -> DataFrame:
    """Drop one trailing CR and, on line 1, a leading byte-order mark."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^﻿", "")).otherwise(text)
    return lines.withColumn("_text", text)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty, non-header line with its fields, typed values and first failure (``reason``)."""
    norm = normalise_lines(lines).where((F.col("_text") != "") & (F.col("_text") != HEADER))
    padded = F.concat(F.col("_text"), F.lit(","))
    tokens = F.when(padded.rlike(_LINE), F.transform(F.regexp_extract_all(padded, F.lit(_TOKEN), 1), _unquote))
    # A one-row generator keeps the tokenised line as a computed column, so
    # the optimizer cannot inline the regular expressions into every field.
    parsed = norm.select("*", F.explode(F.array(tokens)).alias("_tokens"))
    count_ok = F.coalesce(F.size("_tokens") == len(CSV_COLUMNS), F.lit(False))
    fields = {c: F.when(count_ok, F.col("_tokens")[i]) for i, c in enumerate(CSV_COLUMNS)}
    parsed = parsed.withColumns({f"_f_{c}": e for c, e in fields.items()})
    order_id = F.col("_f_order_id")
    date_text = F.col("_f_purchase_date")
    date_ok = (
        date_text.rlike(_DATE)
        & F.try_to_date(date_text, "yyyy-MM-dd").isNotNull()
        & (F.date_format(F.try_to_date(date_text, "yyyy-MM-dd"), "yyyy-MM-dd") == date_text)
    )
    gmv_text = F.col("_f_gmv")
    gmv_ok = gmv_text.isNull() | (gmv_text == "NaN") | gmv_text.rlike(_DECIMAL)
    tickets_text = F.col("_f_tickets")
    tickets_value = F.col("_f_tickets").try_cast("bigint")
    tickets_ok = tickets_text.rlike(_INTEGER) & tickets_value.isNotNull()
    reason = (
        F.when(~count_ok, F.lit(REASONS[0]))
        .when(order_id.isNull(), F.lit(REASONS[1]))
        .when(~F.coalesce(date_ok, F.lit(False)), F.lit(REASONS[2]))
        .when(~F.coalesce(gmv_ok, F.lit(False)), F.lit(REASONS[3]))
        .when(~F.coalesce(tickets_ok, F.lit(False)), F.lit(REASONS[4]))
    )
    return parsed.withColumns({"reason": reason, "_tickets": tickets_value})


def bronze_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines as typed purchase rows, with their file and line number."""
    valid = parsed.where(F.col("reason").isNull())
    cols = []
    for c in CSV_COLUMNS:
        if c == "gmv":
            cols.append(F.col("_f_gmv").cast("double").alias("gmv"))
        elif c == "tickets":
            cols.append(F.col("_tickets").alias("tickets"))
        else:
            cols.append(F.col(f"_f_{c}").alias(c))
    return valid.select(*cols, F.col("received_at").alias("loaded_at"), "file_name", "line_no")


def bronze_ingest(lines: DataFrame) -> DataFrame:
    return bronze_rows(parse_lines(lines))


def upload_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are neither empty nor a header and fail validation, with the original text."""
    bad = parse_lines(lines).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", "reason", "line")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Valid and invalid lines from one parse.

    Valid lines are typed purchase rows with ``reason`` and ``line`` null; invalid
    ones have only their place, the first reason they fail, and their text.
    """
    parsed = parse_lines(lines)
    valid = F.col("reason").isNull()
    typed = {"gmv": F.col("_f_gmv").try_cast("double"), "tickets": F.col("_tickets")}
    columns = [F.when(valid, typed.get(c, F.col(f"_f_{c}"))).alias(c) for c in CSV_COLUMNS]
    return parsed.select(*columns, F.when(valid, F.col("received_at")).alias("loaded_at"), "file_name", "line_no", "reason", F.when(~valid, F.col("line")).alias("line"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class BronzeStore:
    """Bronze purchases as a base table plus committed upload batches.

    An append writes the batch's rows into a new folder, then records its files
    in the manifest. Readers see only batches named in the manifest, so a batch
    becomes visible all at once; files already in the manifest are skipped, so
    re-running an append (also after a stop midway) adds nothing twice.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def manifest(self) -> DataFrame:
        if _exists(self.spark, self.manifest_path):
            return self.spark.read.parquet(self.manifest_path)
        return self.spark.createDataFrame([], "file_name string, batch_id string")

    def append(self, ingested: DataFrame, batch_id: str) -> int:
        """Append the rows of files not yet recorded; returns the number of newly recorded files."""
        done = self.manifest().select("file_name")
        new = ingested.join(done, "file_name", "left_anti")
        files = new.select("file_name").distinct()
        n_files = files.count()
        if n_files == 0:
            return 0
        commit = f"{batch_id}-{uuid.uuid4().hex}"  # its own folder: an id used before takes nothing away
        new.write.parquet(f"{self.root}/batches/batch_id={commit}")
        files.withColumn("batch_id", F.lit(commit)).write.mode("append").parquet(self.manifest_path)
        return n_files

    def uploads(self) -> DataFrame:
        """Committed upload rows, with file_name and line_no."""
        schema = T.StructType(
            list(PURCHASE_SCHEMA.fields) + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
        )
        batches = f"{self.root}/batches"
        if not _exists(self.spark, batches):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(T.StructType(list(schema.fields) + [T.StructField("batch_id", T.StringType())])).parquet(
            batches
        )
        committed = self.manifest().select("batch_id").distinct()
        return rows.join(F.broadcast(committed), "batch_id", "left_semi").drop("batch_id")

    def table(self) -> DataFrame:
        """The bronze table: every base row plus every committed upload row."""
        return self.base.select(*PURCHASE_COLUMNS).unionByName(self.uploads().select(*PURCHASE_COLUMNS))
