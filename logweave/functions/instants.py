"""ISO-8601 instants as epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Date, time with optional seconds and a fraction of up to nine digits, and a
# zone; only the zone "Z" is accepted (checked separately).
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]X"


def iso_instant_millis(text: Column) -> Column:
    """Epoch milliseconds of an ISO-8601 UTC instant, floored; null if invalid.

    Accepts a date, a time with optional seconds and a fraction of up to nine
    digits, and a final ``Z``.  Bare dates, other offsets, impossible dates
    and free text give null.  The zone comes from the text, so the session
    time zone plays no part; instants before 1970 floor toward minus infinity.
    """
    parsed = F.try_to_timestamp(text, F.lit(ISO_INSTANT_PATTERN))
    return F.when(text.endswith("Z"), F.unix_millis(parsed))


def format_instant_millis(ms: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, omitting a zero fraction."""
    rem = F.pmod(ms, F.lit(MS_PER_DAY))
    days = ((ms - rem) / F.lit(MS_PER_DAY)).cast("int")
    date_text = F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    hh = (rem / 3_600_000).cast("int")
    mi = ((rem % 3_600_000) / 60_000).cast("int")
    ss = ((rem % 60_000) / 1_000).cast("int")
    frac = (rem % 1_000).cast("int")
    frac_text = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0")))
    return F.when(ms.isNotNull(), F.concat(
        date_text, F.lit("T"), two(hh), F.lit(":"), two(mi), F.lit(":"), two(ss),
        frac_text, F.lit("Z")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
