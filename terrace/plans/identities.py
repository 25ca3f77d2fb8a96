"""Addresses that belong to one person in spite of typing errors, so that requests reach all of their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.emails import normalize_email
from terrace.operators.groups import connected_groups
from terrace.sources.tables import read_table


def address_links(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of addresses with a name in common, the same digits, and few edits between them.

    rows: address, name. At most a quarter of the longer address may differ. Addresses are
    compared only within a name and digits; pairs that are too far apart are dropped inside
    the join, after a look at their lengths.
    """
    named = (rows.where("address <> '' AND name <> ''").select("address", "name").distinct()
             .withColumns({"digits": F.regexp_replace("address", "[^0-9]+", ""), "size": F.length("address")}))
    other = named.select("name", "digits", F.col("address").alias("b"), F.col("size").alias("b_size"))
    most = F.floor(F.greatest("size", "b_size") / 4).cast("int")
    near = (F.col("address") < F.col("b")) & (F.abs(F.col("size") - F.col("b_size")) <= most)
    pairs = named.join(other, ["name", "digits"]).where(near & (F.levenshtein("address", "b") <= most))
    return pairs.select(F.col("address").alias("a"), "b").distinct()


def link_identities(feed: DataFrame) -> DataFrame:
    """address, person_key, addresses and records for each address of feed (name, email).

    person_key is the smallest address of the person. NULL and empty addresses are left out,
    and NULL and empty names link nothing.
    """
    rows = feed.select(normalize_email("email").alias("address"), normalize_email("name").alias("name")).where("address <> ''")
    counts = rows.groupBy("address").agg(F.count(F.lit(1)).alias("records"))
    leaders = connected_groups(address_links(rows)).withColumnRenamed("node", "address")
    people = counts.join(leaders, "address", "left").withColumn("person_key", F.coalesce("leader", "address"))
    sizes = people.groupBy("person_key").agg(F.count(F.lit(1)).alias("addresses"))
    return people.join(sizes, "person_key").select("address", "person_key", "addresses", "records")


def run_customer_identity_link(spark: SparkSession, folder: str) -> DataFrame:
    """People behind the addresses of the customer feed."""
    return link_identities(read_table(spark, folder, "feed_rows"))
