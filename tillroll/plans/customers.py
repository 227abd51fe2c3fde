"""Customer profile cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import age_in_years
from tillroll.sources.tables import shop_tables

AS_OF = dt.date(2026, 7, 1)

# HTML entities decoded in names, and their characters. '&amp;' is decoded
# last so that each entity is decoded once ('&amp;lt;' becomes '&lt;').
HTML_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&"))

# Spellings of a missing country, compared after trimming and lower-casing.
MISSING_COUNTRY = ("", "n/a")


def _trim_ws(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_name(c: F.Column) -> F.Column:
    """Decode common HTML entities once, trim, collapse inner white space; '' becomes NULL."""
    for entity, char in HTML_ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    c = F.regexp_replace(_trim_ws(c), r"\s+", " ")
    return F.nullif(c, F.lit(""))


def clean_country(c: F.Column) -> F.Column:
    """Trimmed country; NULL, empty and 'n/a' in any case become 'N/A'."""
    trimmed = _trim_ws(c)
    return F.when(trimmed.isNull() | F.lower(trimmed).isin(*MISSING_COUNTRY), F.lit("N/A")).otherwise(trimmed)


def plausible_dob(dob: F.Column, as_of: F.Column, max_age_years: int = 120) -> F.Column:
    """The birth date, or NULL when it is after `as_of` or over `max_age_years` before it."""
    oldest = F.add_months(as_of, -12 * max_age_years)
    return F.when((dob > as_of) | (dob < oldest), F.lit(None).cast("date")).otherwise(dob)


def customers_clean(source, root: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """One cleaned row per customer: country, birth date and age, name and email."""
    t = shop_tables(source, root)
    as_of_col = F.lit(as_of)
    dob = plausible_dob(F.col("dob"), as_of_col)
    return t.shop_customers.select(
        "customer_id",
        "created_at",
        clean_name(F.col("first_name")).alias("first_name"),
        F.lower(_trim_ws(F.col("email"))).alias("email"),
        clean_country(F.col("country")).alias("country"),
        dob.alias("dob"),
        age_in_years(dob, as_of_col).alias("age"),
    )
