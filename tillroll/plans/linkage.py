"""Customer accounts that probably belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import components
from tillroll.plans.customers import MISSING_COUNTRY
from tillroll.sources.tables import shop_tables


def _stars(rows: DataFrame, *key: str) -> DataFrame:
    """Links from all rows with equal keys to the one with the smallest id. Groups are never paired up or collected.

    The smallest ids grow with the rows, and Spark underrates keys made from a text's characters. So the join names its
    method, or all keys could be broadcast by way of the driver.
    """
    least = rows.groupBy(*key).agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("last")).where("b < last")
    return rows.join(least.drop("last").hint("merge"), list(key)).select(F.col("customer_id").alias("a"), "b")


def _without_character(text: str) -> Column:
    """(place, rest) for each character of a text left out."""
    return F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda i: F.struct(i.alias("place"), F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))).alias("rest")),
    )


def duplicate_customers(source, root: str | None = None) -> DataFrame:
    """Groups of accounts linked by equal emails, by emails one character apart with one birth date, or by name, birth date
    and country.

    Two emails of one length differ in one character if they are equal without the one at the same place; two of different
    lengths, if one equals the other without some character. So equal keys find all links, a few dozen keys for each
    customer, and no two accounts are compared. Missing values link nothing. Accounts joined by a chain of links are one
    group, named after its smallest id.
    """
    t = shop_tables(source, root)
    people = t.customers_clean.select("customer_id", "email", "dob", F.lower("first_name").alias("name"), F.lower("country").alias("country"))
    mailed = people.where(F.col("email") != "").select("customer_id", "email", "dob")
    born = mailed.where(F.col("dob").isNotNull())
    shorter = born.select("customer_id", "email", "dob", F.inline(_without_character("email")))
    # One account for each email is enough here, since equal emails are linked anyway.
    whole = born.groupBy("dob", F.col("email").alias("rest")).agg(F.min("customer_id").alias("b"))
    named = people.where(F.col("dob").isNotNull() & F.col("name").isNotNull() & ~F.col("country").isin(*MISSING_COUNTRY))
    links = [
        _stars(mailed, "email"),
        _stars(shorter, "dob", "place", "rest"),
        shorter.join(whole.hint("merge"), ["dob", "rest"]).select(F.col("customer_id").alias("a"), "b"),
        _stars(named, "name", "dob", "country"),
    ]
    groups = components(reduce(DataFrame.union, links))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size"
    )
