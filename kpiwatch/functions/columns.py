"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; nothing is evaluated row by row in Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# RFC 4122 name-space id for DNS names, as 32 hex digits.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once per row, however often ``use`` mentions it. Inside
    the function of a transform or filter it would otherwise be computed for every element."""
    return F.get(F.transform(F.array(value), use), 0)


def nan_to_null(c: str | Column) -> Column:
    """NULL where the value is NULL or NaN, else the value (infinities stay)."""
    c = col_or(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def finite_or_null(c: str | Column) -> Column:
    """NULL where the value is NULL, NaN or infinite."""
    c = col_or(c)
    bad = F.isnan(c) | (c == float("inf")) | (c == float("-inf"))
    return F.when(bad, F.lit(None).cast("double")).otherwise(c)


def is_usable(c: str | Column) -> Column:
    """True for values that are neither NULL nor NaN (infinities count)."""
    c = col_or(c)
    return c.isNotNull() & ~F.isnan(c)


def is_finite(c: str | Column) -> Column:
    c = col_or(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def uuid5_dns(name: str | Column) -> Column:
    """Name-based UUID version 5 in the DNS name space, as 36 lower-case characters.

    sha1(namespace bytes || utf-8 name), then the version nibble is set to 5 and the
    variant bits to 10, exactly as RFC 4122 section 4.3 describes.
    """
    h = F.sha1(F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(col_or(name), "UTF-8")))
    variant = F.lower(
        F.hex((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8))
    )
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def labels_key(labels: str | Column) -> Column:
    """A canonical, groupable form of a label map: its entries sorted by key.

    Maps cannot be grouped or compared in Spark; the sorted entry array can, and two
    maps with the same entries give the same key whatever their insertion order.
    """
    return F.sort_array(F.map_entries(col_or(labels)))


def series_key(metric: str | Column = "metric", labels: str | Column = "labels") -> Column:
    """A series as the 16 bytes of the MD5 of its metric and label set, the same whatever the order
    of the labels. Rows that are sorted or grouped by series need not carry whole label sets.

    A missing metric, label set or label value counts as a value of its own.
    """
    series = F.struct(col_or(metric).alias("metric"), labels_key(labels).alias("labels"))
    return F.unhex(F.md5(F.to_json(series)))


def labels_digest(labels: str | Column) -> Column:
    """Lower-case hex MD5 of the entries sorted by key, each ``key=value``, joined by ','."""
    entries = F.transform(
        labels_key(labels), lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))
    )
    return F.md5(F.array_join(entries, ","))


def normalize_label_name(name: Column, between: str = "") -> Column:
    """Characters outside [a-zA-Z0-9_] become '_', 'label_' goes before a leading digit,
    then the name is lower-cased. With a line break ``between`` names, each of them is."""
    cleaned = F.regexp_replace(name, f"[^a-zA-Z0-9_{between}]", "_")
    return F.lower(F.regexp_replace(cleaned, "(?m)^(?=[0-9])", "label_"))


def rename_keys(entries: Column, rename: Callable[[Column, str], Column]) -> Column:
    """A map of the entries with every key renamed. When keys collide after renaming, the first
    of their entries stays (rebuilding a map with a repeated key raises).

    ``rename`` takes one name, or many with a line break between them, which it keeps. All keys
    of a row are renamed in one text; one by one only if they collide or hold line breaks."""
    names = F.split(rename(F.array_join(entries["key"], "\n"), "\n"), "\n")
    apart = (F.size(names) == F.size(entries)) & (F.size(F.array_distinct(names)) == F.size(entries))
    renamed = F.transform(entries, lambda e: F.struct(rename(e["key"], "").alias("key"), e["value"].alias("value")))

    def first_of_each(es: Column) -> Column:
        return with_value(es["key"], lambda keys: F.filter(es, lambda e, i: F.array_position(keys, e["key"]) == i + 1))

    return F.when(apart, F.map_from_arrays(names, entries["value"])).otherwise(
        F.map_from_entries(with_value(renamed, first_of_each)))


def normalize_label_map(labels: str | Column) -> Column:
    """Rename every key with ``normalize_label_name``. When keys collide, the entry whose original
    key sorts first in binary order stays."""
    return rename_keys(labels_key(labels), normalize_label_name)


def epoch_seconds_floor(ts: str | Column) -> Column:
    """Whole epoch seconds at or below a timestamp, independent of the session zone."""
    return F.floor(F.unix_micros(col_or(ts)) / F.lit(1_000_000)).cast("long")


def utc_hour(ts: str | Column) -> Column:
    return F.pmod(F.floor(epoch_seconds_floor(ts) / 3600), F.lit(24)).cast("int")


def utc_minute(ts: str | Column) -> Column:
    return F.pmod(F.floor(epoch_seconds_floor(ts) / 60), F.lit(60)).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """Monday = 0 .. Sunday = 6; 1970-01-01 was a Thursday (3)."""
    return F.pmod(F.floor(epoch_seconds_floor(ts) / 86400) + 3, F.lit(7)).cast("int")


def floor_to_seconds(ts: str | Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch (UTC buckets)."""
    us = F.unix_micros(col_or(ts))
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, step))


def seconds_between(a: str | Column, b: str | Column) -> Column:
    """b - a in fractional seconds, exact to the microsecond."""
    return (F.unix_micros(col_or(b)) - F.unix_micros(col_or(a))) / F.lit(1_000_000.0)


def uniform01(*cols: Column) -> Column:
    """A reproducible pseudo-random number in [0, 1) from a hash of the given columns."""
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def nanos_to_decimal(nanos: Column) -> Column:
    """An integer count of 1e-9 units as an exact decimal(28,9)."""
    return (nanos.cast("decimal(28,0)") / F.lit(1_000_000_000)).cast("decimal(28,9)")


def decimal_to_nanos(amount: Column) -> Column:
    """An exact decimal amount as a count of 1e-9 units (decimal(38,0))."""
    return (amount.cast("decimal(38,9)") * F.lit(1_000_000_000)).cast("decimal(38,0)")


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select(*[F.col(n) for n in names])
