"""Jobs on when and in which direction accounts of the interaction log had contact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triadic.operators import contacts
from triadic.plans.interaction import links


def link_degrees_at_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row with the degrees that both accounts had at that moment."""
    return contacts.degrees_at_contact(links(spark, folder))


def week_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Trios of accounts that all had contact with each other within one week, and when that first happened."""
    return contacts.trios_within(links(spark, folder), 168)


def rolling_contact_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each active account's estimated distinct contacts over the last seven days."""
    return contacts.rolling_contacts(links(spark, folder), 7)


def directed_triangle_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles of the log by who contacts whom."""
    return contacts.triangle_patterns(links(spark, folder).select("src", "dst"))
