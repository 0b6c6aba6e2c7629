"""Column expressions shared by the purchase jobs.

All of these are built-in Spark SQL expressions: they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that marks "no value" in hash and legend columns, mainly "no return leg".
SENTINEL = "0"

# Bounds of the pandemic band: before the start is 'pre-covid', from the start
# through the end (inclusive) 'durante-covid', after it 'pos-covid'.
PANDEMIC_START = "2020-03-11"
PANDEMIC_END = "2023-05-05"
REGIME_BEFORE, REGIME_DURING, REGIME_AFTER = "pre-covid", "durante-covid", "pos-covid"

# Day parts by hour of purchase, right-closed bins: 0-5, 6-11, 12-17, 18-23.
DAY_PARTS = [(5, "Madrugada"), (11, "Manhã"), (17, "Tarde"), (23, "Noite")]

# Ticket bands, right-closed bins over (0, 1], (1, 2], (2, 3], (3, 5], (5, 100].
TICKET_BANDS = [(1, "1 Ticket"), (2, "2 Tickets"), (3, "3 Tickets"), (5, "4-5 Tickets"), (100, "6+ Tickets")]

# Short weekday labels, Monday (0) to Sunday (6).
WEEKDAY_LABELS = ["Seg", "Ter", "Qua", "Qui", "Sex", "Sáb", "Dom"]

# Label of a one-way trip's return route.
NO_RETURN_ROUTE = "Sem Volta"

# Money has cents: sums are taken exactly in this decimal type, then turned into double.
MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL, so that NaN never compares or sums."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column (nulls skipped), as double; NULL when all are null."""
    return F.sum(col(c).cast(MONEY)).cast("double")


def money_total(c: str | Column) -> Column:
    """Exact sum of a money column, 0 when it has no values."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def money_mean(c: str | Column) -> Column:
    """Mean of the non-null values of a money column from its exact sum; NULL if none."""
    return F.try_divide(money_sum(c), F.count(col(c)).cast("double"))


def legend_key(c: str | Column) -> Column:
    """The text a legend is decided by: NULL and the sentinel both become the sentinel."""
    return F.coalesce(col(c), F.lit(SENTINEL))


def regime(date_col: str | Column, start: str = PANDEMIC_START, end: str = PANDEMIC_END) -> Column:
    d = col(date_col)
    return (
        F.when(d < F.lit(start).cast("date"), F.lit(REGIME_BEFORE))
        .when(d <= F.lit(end).cast("date"), F.lit(REGIME_DURING))
        .otherwise(F.lit(REGIME_AFTER))
    )


def round_half_even(c: str | Column, digits: int) -> Column:
    """Scale, round half to even, scale back: 1/32 -> 0.0312 and 1.015 -> 1.01 at 2 digits."""
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def ln1p(c: str | Column) -> Column:
    """ln(1 + x), computed literally as the log of 1 + x (NULL for x <= -1)."""
    x = col(c).cast("double")
    return F.when(x > -1, F.log(F.lit(1.0) + x))


def weekday(date_col: str | Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(col(date_col))


_TIME = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def parse_hour(time_col: str | Column) -> Column:
    """Hour of an ``H:m:s`` text with one or two ASCII digits per field; NULL if invalid."""
    t = col(time_col)
    h = F.regexp_extract(t, _TIME, 1)
    m = F.regexp_extract(t, _TIME, 2)
    s = F.regexp_extract(t, _TIME, 3)
    valid = t.rlike(_TIME) & (h.cast("int") <= 23) & (m.cast("int") <= 59) & (s.cast("int") <= 59)
    return F.when(F.coalesce(valid, F.lit(False)), h.cast("int"))


def right_closed_bins(c: str | Column, bins: list[tuple[int, str]], low: int) -> Column:
    """Label of the right-closed bin (previous edge, edge] holding ``c``; NULL outside (low, last edge]."""
    c = col(c)
    expr = None
    prev = low
    for edge, label in bins:
        cond = (c > prev) & (c <= edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        prev = edge
    return expr


def day_part(hour_col: str | Column) -> Column:
    return right_closed_bins(hour_col, DAY_PARTS, -1)


def ticket_band(tickets_col: str | Column) -> Column:
    return right_closed_bins(tickets_col, TICKET_BANDS, 0)


def route(origin: str | Column, destination: str | Column) -> Column:
    return F.concat(col(origin), F.lit(" -> "), col(destination))


def return_route(return_origin: str | Column, return_destination: str | Column) -> Column:
    return F.when(col(return_destination) == F.lit(SENTINEL), F.lit(NO_RETURN_ROUTE)).otherwise(
        route(return_origin, return_destination)
    )


def carrier_pair(carrier: str | Column, return_carrier: str | Column) -> Column:
    return F.concat(col(carrier), F.lit(" + "), col(return_carrier))


def flag(cond: Column) -> Column:
    """A condition as a 0/1 tinyint; NULL counts as 0."""
    return F.coalesce(cond, F.lit(False)).cast("tinyint")


def same_carrier(carrier: str | Column, return_carrier: str | Column) -> Column:
    return flag((col(carrier) == col(return_carrier)) & (col(return_carrier) != F.lit(SENTINEL)))


def mirrored_route(
    origin: str | Column, destination: str | Column, return_origin: str | Column, return_destination: str | Column
) -> Column:
    return flag(
        (col(return_destination) != F.lit(SENTINEL))
        & (col(return_origin) == col(destination))
        & (col(return_destination) == col(origin))
    )


def weekday_label(weekday_col: str | Column) -> Column:
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.element_at(labels, col(weekday_col).cast("int") + 1)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without zone, from its own fields.

    Built from the date and the time-of-day fields, so it never passes through
    the session time zone and stays monotone across daylight-saving changes.
    """
    t = col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = (F.hour(t) * 3600 + F.minute(t) * 60).cast("bigint") * F.lit(1_000_000)
    seconds = (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint")
    return days * F.lit(86_400_000_000) + clock + seconds
