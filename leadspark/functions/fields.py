"""More field helpers: ZIP and e-mail extraction, owner-name repair,
street choice, two-digit-year dates and log age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadspark.functions.text import is_blank


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_zip(c) -> Column:
    """First five-digit group in free text (e.g. the end of an address)."""
    z = F.regexp_extract(_c(c), r"(?<![0-9])([0-9]{5})(?:-[0-9]{4})?(?![0-9])", 1)
    return F.when(z != "", z)


# An address starts where a run of its characters starts, so long texts are read once.
EMAIL = r"(?<![A-Za-z0-9_.+\-])[A-Za-z0-9_.+\-]++@[A-Za-z0-9.\-]+\.[A-Za-z0-9\-]+"


def find_email(c) -> Column:
    """First e-mail address inside a text, as written; null if there is none."""
    return F.nullif(F.regexp_extract(_c(c), EMAIL, 0), F.lit(""))


def clean_email(c) -> Column:
    """First e-mail address found in the text, lower-cased; null if none."""
    e = F.regexp_extract(_c(c), r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}", 0)
    return F.when(e != "", F.lower(e))


def swap_owner_names(f1, l1, f2, l2) -> Column:
    """struct(first, last, first_2, last_2): the first owner is one with a first
    name if there is any, and an owner without a last name takes the other's."""
    f1, l1, f2, l2 = (_c(x) for x in (f1, l1, f2, l2))
    named, pair = f1.isNotNull(), l1.isNotNull() & l2.isNotNull()
    second_last = F.when(f2.isNotNull(), F.coalesce(l2, l1)).when(l1.isNotNull(), l2)
    return F.struct(F.coalesce(f1, f2).alias("first"),
                    F.when(named | f2.isNull(), F.coalesce(l1, l2)).otherwise(F.coalesce(l2, l1)).alias("last"),
                    F.when(named, f2).alias("first_2"),
                    F.when(named, second_last).when(pair, F.when(f2.isNull(), l2).otherwise(l1)).alias("last_2"))


def derive_full_name(mailing_name, first, last) -> Column:
    """Owner full name: the mailing name, else 'first last', else UNKNOWN."""
    m = F.when(~is_blank(mailing_name), F.trim(_c(mailing_name)))
    fl = F.trim(F.concat_ws(" ", F.when(~is_blank(first), F.trim(_c(first))),
                            F.when(~is_blank(last), F.trim(_c(last)))))
    return F.coalesce(m, F.when(fl != "", fl), F.lit("UNKNOWN"))


def first_street(primary, secondary) -> Column:
    """The primary street unless null, 'NULL' or blank; else the secondary;
    else ''."""
    ok = lambda x: F.when(~is_blank(x) & (F.upper(F.trim(_c(x))) != "NULL"), _c(x))
    return F.coalesce(ok(primary), ok(secondary), F.lit(""))


def parse_short_date(c) -> Column:
    """Date from 'M/d/yy' or 'M/d/yyyy'; two-digit years 69-99 are 19xx and
    00-68 are 20xx (the C library rule); anything else is null."""
    x = F.trim(_c(c))
    d = F.coalesce(F.to_date(F.try_to_timestamp(x, F.lit("M/d/yyyy"))), F.to_date(F.try_to_timestamp(x, F.lit("M/d/yy"))))
    two = x.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$")
    return F.when(two & (F.year(d) >= 2069), F.add_months(d, -1200)).otherwise(d)


def log_age(c) -> Column:
    """log(1 + age) for model inputs; null for missing or negative ages."""
    return F.when(_c(c) >= 0, F.log1p(_c(c).cast("double")))
