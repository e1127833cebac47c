"""Column expressions shared by the jobs.  All are built-in Spark functions, so they
stay inside whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def station_key(prefix: str | Column, code: Column) -> Column:
    """Network prefix, '-' and the source code; a null code gives a null key."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(p, F.lit("-"), code)


def integer_text(text: Column) -> Column:
    """A number sent as text, read as a base-10 integer and written back ('007' -> '7').
    Null when it is not an integer."""
    return text.try_cast("bigint").cast("string")


def name_part(name: Column) -> Column:
    """Text between the first and second '-', spaces kept; '' when there is no '-'."""
    return F.split_part(name, F.lit("-"), F.lit(2))


def status_from_text(status: Column) -> Column:
    """OPEN -> OUI, CLOSED -> NON, anything else unchanged."""
    return F.when(status == "OPEN", "OUI").when(status == "CLOSED", "NON").otherwise(status)


def status_from_flag(flag: Column) -> Column:
    """GBFS is_installed: '1' or 'true' -> OUI, '0' or 'false' -> NON, else null."""
    return F.when(flag.isin("1", "true"), "OUI").when(flag.isin("0", "false"), "NON")


def text_date(text: Column) -> Column:
    """Calendar date written in the first ten characters of an ISO 8601 text,
    whatever its offset; null when null or not a date."""
    return F.substring(text, 1, 10).try_cast("date")


def epoch_utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def epoch_to_iso(seconds: Column) -> Column:
    """Epoch seconds as ISO 8601 text in UTC ('2024-03-01T23:30:00+00:00'), whatever
    the session time zone."""
    utc_wall = F.to_utc_timestamp(F.timestamp_seconds(seconds), F.current_timezone())
    return F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def midnight(day: Column) -> Column:
    """A date widened to a timestamp at midnight, without time zone."""
    return day.cast("timestamp_ntz")


def valid_city_code(code: Column) -> Column:
    """A commune code that can name a city: not null and not reading as integer 0.
    Non-numeric codes such as Corsican '2A004' stay valid."""
    return code.isNotNull() & F.coalesce(code.try_cast("int") != 0, F.lit(True))


def round_half_even_2(x: Column) -> Column:
    """Two decimals, by scaling by 100 and rounding half to even (0.125 -> 0.12)."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def to_float(x: Column) -> Column:
    return x.cast("float")
