"""Parsing of the feed's raw text values: money, flags and zip codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money columns of the listing feed, held as text in the raw feed.
MONEY_COLUMNS = (
    "price",
    "weekly_price",
    "monthly_price",
    "security_deposit",
    "cleaning_fee",
    "extra_people",
)

# Flag columns of the listing feed, held as text in the raw feed.
FLAG_COLUMNS = (
    "host_is_superhost",
    "host_has_profile_pic",
    "host_identity_verified",
    "is_location_exact",
    "instant_bookable",
)

MONEY_TYPE = "decimal(12,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: str | Column) -> Column:
    """Money text without '$', ',' and edge blanks."""
    return F.trim(F.regexp_replace(_col(c), r"[$,]", ""))


def parse_money(c: str | Column) -> Column:
    """Money text as decimal(12,2); empty, null or non-numeric text gives null."""
    return money_text(c).try_cast(MONEY_TYPE)


def bad_money(c: str | Column) -> Column:
    """True when the money text is non-empty but not a number."""
    stripped = money_text(c)
    return F.coalesce((stripped != F.lit("")) & stripped.try_cast(MONEY_TYPE).isNull(), F.lit(False))


def flag_text(c: str | Column) -> Column:
    return F.lower(F.trim(_col(c)))


def parse_flag(c: str | Column) -> Column:
    """'t'/'true' -> true, 'f'/'false' -> false (any case, edge blanks ignored), else null."""
    v = flag_text(c)
    return (
        F.when(v.isin("t", "true"), F.lit(True))
        .when(v.isin("f", "false"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def bad_flag(c: str | Column) -> Column:
    """True when a flag holds non-empty text that is not t, f, true or false."""
    raw = _col(c)
    return F.coalesce(raw.isNotNull() & (raw != F.lit("")) & ~flag_text(c).isin("t", "f", "true", "false"), F.lit(False))


def zip5(c: str | Column) -> Column:
    """The first run of exactly five digits, else null."""
    found = F.regexp_extract(_col(c), r"(?<![0-9])([0-9]{5})(?![0-9])", 1)
    return F.when(found != F.lit(""), found)
