"""Row and column hygiene for mapped lead files, and per-row field cleaning.

Lead rows are keyed by (file_id, line_no). Per-file statistics (modes,
null shares) are computed with grouped aggregates, which combine partially
on the map side, and joined back by file; a bulk file therefore never has to
fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.functions import text as X
from leadspark.functions.dates import age_from_yyyymm

KEY = ["file_id", "line_no"]


def value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in KEY]


def zip_normalise(leads: DataFrame) -> DataFrame:
    """Five-digit mailing and property ZIPs."""
    return leads.select(*KEY, X.zip5("mail_zip_code").alias("mail_zip5"),
                        X.zip5("property_zip_code").alias("property_zip5"))


def state_abbrev(leads: DataFrame) -> DataFrame:
    """Two-letter mailing and property states."""
    return leads.select(*KEY, X.state_code("mail_state_name_short_code").alias("mail_state"),
                        X.state_code("property_state_name_short_code").alias("property_state"))


def clean_owner_name(leads: DataFrame) -> DataFrame:
    """Cleaned owner name and the name without salutations and initials."""
    cleaned = X.clean_name("owner_full_name")
    return leads.select(*KEY, cleaned.alias("cleaned"), X.strip_name(cleaned).alias("stripped"))


def name_suffix(leads: DataFrame) -> DataFrame:
    """Owner name without its generational suffix, and the suffix."""
    s = X.split_suffix("owner_full_name")
    return leads.select(*KEY, s["name"].alias("name"), s["suffix"].alias("suffix"))


FLAG_COLUMNS = ["owner_occupied", "do_not_mail", "absentee_owner", "deceased"]


def parse_flags(leads: DataFrame) -> DataFrame:
    """Booleans from free-text flags and the count of unknown spellings."""
    unknown = sum((X.flag_unknown(c) for c in FLAG_COLUMNS), F.lit(0))
    return leads.select(*KEY, *[X.parse_flag(c).alias(c) for c in FLAG_COLUMNS],
                        unknown.cast("int").alias("unknown_count"))


def age_from_birth_month(leads: DataFrame, as_of="2026-01-01") -> DataFrame:
    """Owner age at ``as_of`` from the yyyymm ``dateofbirth``."""
    age = age_from_yyyymm("dateofbirth", as_of)
    return leads.select(*KEY, age.alias("age"),
                        F.when(age.isNotNull(), "file").otherwise("Unknown").alias("age_source"))


def derive_property_flags(leads: DataFrame) -> DataFrame:
    """Per-lead flags used by the rule engines."""
    addr = F.lower(F.col("property_address"))
    is_apt = F.coalesce(addr.contains("apt") | addr.contains("apartment") | addr.contains("#")
                        | addr.contains("unit"), F.lit(False))
    po = F.coalesce(F.lower("mail_street_address").contains("po box"), F.lit(False))
    mobile = F.when(F.col("phone1").isNotNull(),
                    F.coalesce(F.col("phone1_type") == "Mobile", F.lit(False))
                    | (F.col("phone2").isNotNull() & F.coalesce(F.col("phone2_type") == "Mobile", F.lit(False)))
                    ).otherwise(F.col("phone2").isNotNull())
    owners = F.when(~X.is_blank("owner_2_first_name") | ~X.is_blank("owner_2_last_name"), 2).otherwise(1)
    same = F.coalesce(F.lower(F.trim("property_address")) == F.lower(F.trim("mail_street_address")), F.lit(False))
    return leads.select(*KEY, is_apt.alias("is_apartment"), po.alias("is_po_box"),
                        mobile.alias("mobile_present"), owners.cast("int").alias("num_owners"),
                        same.alias("is_address_same"),
                        (F.col("lot_acreage") * 43560).alias("lot_area_sqft"))


def file_mode(leads: DataFrame, column: str, name: str = "file_mode") -> DataFrame:
    """(file_id, mode): most frequent non-null value per file, ties to the
    smallest value. Counting is a two-level aggregate, skew-safe."""
    counts = leads.filter(F.col(column).isNotNull()).groupBy("file_id", column).count()
    best = F.min(F.struct((-F.col("count")).alias("n"), F.col(column).alias("v")))
    return counts.groupBy("file_id").agg(best["v"].alias(name))


def mode_relative_flags(leads: DataFrame) -> DataFrame:
    """Flag rows whose do-not-mail value departs from the file's mode."""
    m = file_mode(leads, "do_not_mail")
    j = leads.select(*KEY, "do_not_mail").join(m, "file_id", "left")
    flag = F.when(F.col("file_mode").isNull(), F.lit(False)) \
        .otherwise((F.col("file_mode") == "Y") | ~F.col("do_not_mail").eqNullSafe(F.col("file_mode")))
    return j.select(*KEY, "file_mode", flag.alias("dnm_flag"))


def missing_counts(leads: DataFrame) -> DataFrame:
    """Nulls per lead row and whether the owner name is missing."""
    n = sum((F.col(c).isNull().cast("int") for c in value_columns(leads)), F.lit(0))
    return leads.select(*KEY, n.cast("int").alias("missing_count"),
                        X.is_blank("owner_full_name").alias("full_name_missing"))


def dedupe_leads(leads: DataFrame) -> DataFrame:
    """Keep the first line of each group of rows equal in every column but
    line_no (nulls equal nulls), per file. A grouped min, skew-safe."""
    return leads.groupBy("file_id", *[c for c in value_columns(leads)]) \
        .agg(F.min("line_no").alias("line_no")).select(*KEY).distinct()


def drop_sparse_columns(leads: DataFrame, max_null_share: float = 0.5) -> DataFrame:
    """Null share of each column per file; columns at or above the limit are
    the ones dropped before modelling. One aggregation pass, then unpivot."""
    cols = value_columns(leads)

    def is_null(c):
        dtype = leads.schema[c].dataType
        x = F.col(c).isNull()
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            x = x | (F.abs(F.col(c)) == float("inf"))
        return F.sum(x.cast("long")).alias(c)

    agg = leads.groupBy("file_id").agg(F.count(F.lit(1)).alias("_rows"), *[is_null(c) for c in cols])
    long = agg.unpivot(["file_id", "_rows"], cols, "column_name", "_nulls")
    share = (F.col("_nulls") / F.col("_rows")).cast("double")
    return long.select("file_id", "column_name", share.alias("null_share"),
                       (share < max_null_share).alias("kept"))
