"""The code dictionary in nested JSON form, ``{domain: {hash: code}}``.

The nested form is built with ``map_from_entries`` per domain and written as
one JSON object by Spark; reading it back goes through ``from_json`` with a
map schema and ``explode``. The dictionary is a dimension table, so its JSON
is small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.encoding import DOMAINS

NESTED_TYPE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.LongType()))


def nested(dictionary: DataFrame, domains: Sequence[str] = tuple(DOMAINS)) -> DataFrame:
    """One row per domain with ``codes``, a map from hash to code; an empty domain has an empty map."""
    spark = dictionary.sparkSession
    names = spark.createDataFrame([(d,) for d in domains], "code_domain string")
    per = dictionary.groupBy("code_domain").agg(
        F.map_from_entries(F.collect_list(F.struct("hash", F.col("code").cast("bigint")))).alias("codes")
    )
    empty = F.create_map().cast("map<string,bigint>")
    return names.join(per, "code_domain", "left").select("code_domain", F.coalesce("codes", empty).alias("codes"))


def to_json_text(dictionary: DataFrame) -> DataFrame:
    """One row holding the whole dictionary as one JSON object."""
    per = nested(dictionary)
    return per.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("code_domain", "codes")))).alias("value"))


def save(dictionary: DataFrame, path: str) -> None:
    """Write the nested dictionary as UTF-8 JSON text (one object) under ``path``."""
    to_json_text(dictionary).coalesce(1).write.mode("overwrite").text(path)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved JSON dictionary back as ``(code_domain, hash, code)`` rows."""
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", NESTED_TYPE).alias("m"))
    per_domain = parsed.select(F.explode("m").alias("code_domain", "codes"))
    return per_domain.select("code_domain", F.explode("codes").alias("hash", "code"))
