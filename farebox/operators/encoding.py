"""Code dictionaries for city and carrier hashes, readable customer ids, decoding.

A dictionary is a small dimension table ``(code_domain, hash, code)``. It is
fitted once on all raw rows (codes in order of first appearance), saved, and
applied with broadcast joins; it is never built as a driver-side map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import SENTINEL, epoch_micros, nan_to_null, regime
from farebox.operators.ordering import ordinal
from farebox.sources.tables import CARRIER_COLUMNS, CITY_COLUMNS, PURCHASE_COLUMNS

# Domains of the saved dictionary: the columns each reads, in scan order, and
# the prefix of its legends.
DOMAINS = {
    "city": (CITY_COLUMNS, "Cidade"),
    "carrier": (CARRIER_COLUMNS, "Empresa"),
}
CUSTOMER_PREFIX = "Cliente_"
NULL_CUSTOMER = "Cliente_-1"
LEGEND_NAMES = {
    "origin_hash": "origin",
    "destination_hash": "destination",
    "return_origin_hash": "return_origin",
    "return_destination_hash": "return_destination",
    "carrier_hash": "carrier",
    "return_carrier_hash": "return_carrier",
}
DOMAIN_OF = {c: d for d, (cols, _) in DOMAINS.items() for c in cols}


def load_order(columns: Sequence[str] = PURCHASE_COLUMNS) -> Column:
    """The row's position key in load order: landing time, booking code, then the rest."""
    first = ["loaded_at", "order_id"]
    return F.struct(*[F.col(c) for c in first + [c for c in columns if c not in first]])


def first_appearance(raw: DataFrame, domains: dict = DOMAINS) -> DataFrame:
    """Per (code_domain, hash): the scan position where it is first seen.

    The position is (column index within the domain, load-order key): a domain's
    first column is scanned over all rows before its second. Null and the
    sentinel are skipped. The smallest (column index, landing time) is found
    with a hash aggregate over one packed long; only rows tied on it are then
    compared on the rest of the load order, which is a handful per hash.
    """
    key = load_order(raw.columns)
    entries = []
    for domain, (cols, _) in domains.items():
        for i, c in enumerate(cols):
            entries.append(F.struct(F.lit(domain).alias("code_domain"), F.lit(i).alias("ci"), F.col(c).alias("hash")))
    exploded = raw.select(F.explode(F.array(*entries)).alias("e"), key.alias("k")).select("e.*", "k")
    seen = exploded.where(F.col("hash").isNotNull() & (F.col("hash") != F.lit(SENTINEL)))
    # Column index in the top bits, landing time (micros, NULL first) below.
    micros = F.coalesce(epoch_micros(F.col("k.loaded_at")) + F.lit(1 << 59), F.lit(0))
    packed = (F.col("ci").cast("bigint") * F.lit(1 << 60) + micros).alias("_p")
    seen = seen.withColumn("_p", packed)
    lowest = seen.groupBy("code_domain", "hash").agg(F.min("_p").alias("_p"))
    tied = seen.join(F.broadcast(lowest), ["code_domain", "hash", "_p"])
    return tied.groupBy("code_domain", "hash").agg(F.min(F.struct("ci", "k")).alias("first_seen"))


def dictionary_fit(raw: DataFrame, domains: dict = DOMAINS) -> DataFrame:
    """Codes 0..n-1 per domain in order of first appearance.

    The window runs over the distinct hashes of a domain (a dimension table of
    a few hundred rows), never over purchases.
    """
    first = first_appearance(raw, domains)
    w = Window.partitionBy("code_domain").orderBy("first_seen")
    return first.select("code_domain", "hash", (F.row_number().over(w) - 1).cast("bigint").alias("code"))


def dictionary_extend(saved: DataFrame, raw: DataFrame, domains: dict = DOMAINS) -> DataFrame:
    """The saved dictionary plus new hashes of ``raw``, numbered after the domain's largest code.

    Saved rows never change; new hashes follow their first-appearance order.
    """
    saved = saved.select("code_domain", "hash", F.col("code").cast("bigint"))
    first = first_appearance(raw, domains)
    new = first.join(saved.select("code_domain", "hash"), ["code_domain", "hash"], "left_anti")
    top = saved.groupBy("code_domain").agg(F.max("code").alias("_max"))
    w = Window.partitionBy("code_domain").orderBy("first_seen")
    numbered = new.join(top, "code_domain", "left").select(
        "code_domain",
        "hash",
        (F.coalesce(F.col("_max"), F.lit(-1)) + F.row_number().over(w)).cast("bigint").alias("code"),
    )
    return saved.unionByName(numbered)


# Stands for the code of a null or sentinel hash; an unknown hash has a null code.
NO_CODE = -(1 << 62)


def with_codes(df: DataFrame, dictionary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the code of each hash column under the name of its legend (``origin_hash`` -> ``origin``).

    The dictionary is a dimension table of bounded size (hashes of a city and a
    carrier pool), so each lookup is a broadcast hash join in the same stage.
    """
    out = df
    for c in columns:
        lookup = F.broadcast(
            dictionary.where(F.col("code_domain") == F.lit(DOMAIN_OF[c])).select(
                F.col("hash").alias(f"_h_{c}"), F.col("code").cast("bigint").alias(f"_c_{c}")
            )
        )
        out = out.join(lookup, out[c] == F.col(f"_h_{c}"), "left")
        none = F.col(c).isNull() | (F.col(c) == F.lit(SENTINEL))
        out = out.withColumn(LEGEND_NAMES[c], F.when(none, F.lit(NO_CODE)).otherwise(F.col(f"_c_{c}"))).drop(f"_h_{c}", f"_c_{c}")
    return out


def legend(code: str, prefix: str) -> Column:
    """'0' for null or the sentinel, prefix_<code> for a known hash, prefix_NA for an unknown one."""
    c = F.col(code)
    return (
        F.when(c.isNull(), F.lit(f"{prefix}_NA"))
        .when(c == F.lit(NO_CODE), F.lit(SENTINEL))
        .otherwise(F.concat(F.lit(f"{prefix}_"), c.cast("string")))
    )


def with_legends(coded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn the codes of ``with_codes`` into legends."""
    return coded.withColumns({LEGEND_NAMES[c]: legend(LEGEND_NAMES[c], DOMAINS[DOMAIN_OF[c]][1]) for c in columns})


def apply_dictionary(df: DataFrame, dictionary: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add the legend of each hash column (``origin_hash`` -> ``origin``) with broadcast lookups."""
    columns = list(columns or LEGEND_NAMES)
    return with_legends(with_codes(df, dictionary, columns), columns)


# A contact holding at least this share of all rows is a hot key; at most
# 1 / HOT_SHARE contacts can qualify, so their ids are a bounded broadcast.
HOT_SHARE = 0.001


def customer_code_table(raw: DataFrame, column: str = "customer_hash") -> DataFrame:
    """Per distinct contact hash: ``Cliente_<rank>`` by code-point order and its row count.

    Null is ``Cliente_-1``. The rank is a two-level ordinal over the distinct
    hashes bucketed by their first two characters, so no task holds all
    customers. The row counts let the id join treat hot contacts apart. Contacts
    travel packed.
    """
    counted = raw.groupBy(packed(F.col(column)).alias("_packed")).agg(F.count(F.lit(1)).alias("rows"))
    # The ordinal reads the contacts twice. One shuffle serves both, since both ask for the
    # count, and a bucket that cannot be null adds no condition to one of them.
    known = counted.where(F.col("_packed").isNotNull() & (F.col("rows") > 0)).select(unpacked(F.col("_packed")).alias("customer_hash"), "rows")
    ranked = ordinal(
        known, [F.col("customer_hash")], [F.coalesce(F.substring(F.col("customer_hash"), 1, 2), F.lit(""))], name="_rank"
    ).select(
        "customer_hash",
        F.concat(F.lit(CUSTOMER_PREFIX), F.col("_rank").cast("string")).alias("customer_id"),
        "rows",
    )
    nulls = counted.where(F.col("_packed").isNull()).select(
        F.lit(None).cast("string").alias("customer_hash"), F.lit(NULL_CUSTOMER).alias("customer_id"), "rows"
    )
    return ranked.unionByName(nulls)


def customer_codes(raw: DataFrame, column: str = "customer_hash") -> DataFrame:
    """One row per distinct contact hash with its readable customer id."""
    return customer_code_table(raw, column).select("customer_hash", "customer_id")


def packed(text: Column) -> Column:
    """A binary key that is equal for equal texts only, of half the length for lower-case hexadecimal digits."""
    short = F.unhex(text)
    return F.when(F.lower(F.hex(short)) == text, F.concat(F.lit(b"\x01"), short)).otherwise(F.concat(F.lit(b"\x00"), text.cast("binary")))


def unpacked(key: Column) -> Column:
    """The text of a ``packed`` key."""
    rest = F.substring(key, 2, (1 << 31) - 1)
    return F.when(F.substring(key, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def attach_customer_ids(df: DataFrame, codes: DataFrame, column: str = "customer_hash", salt: str = "order_id") -> DataFrame:
    """Add ``customer_id`` by joining the contact codes, with hot contacts split off.

    ``codes`` is the table of ``customer_code_table``. Contacts holding at
    least ``HOT_SHARE`` of the rows take their id from a broadcast of at most
    1 / HOT_SHARE rows. Their rows and the null contacts then carry a salted
    key that matches nothing, so the sort-merge join for the remaining contacts
    spreads them evenly instead of sending a hot key to a single task. The key
    travels packed, and once.
    """
    total = codes.agg(F.sum("rows").alias("_total"))
    known = codes.where(F.col("customer_hash").isNotNull())
    hot = known.crossJoin(F.broadcast(total)).where(F.col("rows") >= F.lit(HOT_SHARE) * F.col("_total"))
    hot_ids = F.broadcast(hot.select(F.col("customer_hash").alias("_hh"), F.col("customer_id").alias("_hot_id")))
    h = F.col(column)
    marked = df.join(hot_ids, h == F.col("_hh"), "left").drop("_hh")
    known_id = F.when(h.isNull(), F.lit(NULL_CUSTOMER)).otherwise(F.col("_hot_id"))
    salted = F.concat(F.lit(b"\x02"), F.col(salt).cast("binary"))
    keyed = marked.withColumn("_known_id", known_id).withColumn("_jk", F.when(F.col("_known_id").isNotNull(), salted).otherwise(packed(h)))
    cold = known.select(packed(F.col("customer_hash")).alias("_c_jk"), F.col("customer_id").alias("_cold_id"))
    joined = keyed.join(cold, F.col("_jk") == F.col("_c_jk"), "left")
    return joined.withColumn("customer_id", F.coalesce("_known_id", "_cold_id")).drop("_hot_id", "_known_id", "_jk", "_c_jk", "_cold_id")


DECODED_COLUMNS = [
    "order_id",
    "customer_id",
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
    "regime",
    "loaded_at",
]


def decode_purchases(raw: DataFrame, dictionary: DataFrame, codes: DataFrame) -> DataFrame:
    """Typed, decoded purchase rows: parsed date, customer id, legends, regime.

    The date parse and the 16-bit ticket cast run under ANSI mode, so a bad date
    or an oversized ticket count fails the job instead of passing silently.
    """
    typed = raw.withColumns(
        {
            "purchase_date": F.to_date(F.col("purchase_date"), "yyyy-MM-dd"),
            "gmv": nan_to_null("gmv"),
            "tickets": F.col("tickets").cast("smallint"),
        }
    )
    # Codes travel to the customer ids and become legends there: a number is shorter than its legend.
    decoded = with_legends(attach_customer_ids(with_codes(typed, dictionary, list(LEGEND_NAMES)), codes), list(LEGEND_NAMES))
    return decoded.withColumn("regime", regime("purchase_date")).select(*DECODED_COLUMNS)
