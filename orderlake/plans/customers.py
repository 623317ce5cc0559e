"""Customers as people and places: ids of one person, spellings of one city."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import dollars_from_cent_sum
from orderlake.operators.components import components
from orderlake.plans.intermediate import line_total_cents
from orderlake.session import checkpointed

#: The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def person_ids(raw_customers: DataFrame) -> DataFrame:
    """(customer_id, person_id): customer ids that share a customer_unique_id, also through others, are one person.

    person_id is the smallest customer_id of the person.  All versions of a
    customer count.  A NULL or blank customer_unique_id links nobody.  Each
    shared id becomes a star around its smallest customer, so that an id
    with very many customers gives one link for each and not one per pair.
    """
    named = raw_customers.select("customer_id", "customer_unique_id").distinct()
    linking = named.where(~F.col("customer_unique_id").rlike(r"(?U)^\s*$"))
    centre = linking.groupBy("customer_unique_id").agg(F.min("customer_id").alias("b"))
    links = linking.join(centre, "customer_unique_id").select(F.col("customer_id").alias("a"), "b")
    groups = components(links).withColumnRenamed("id", "customer_id")
    return named.select("customer_id").distinct().join(groups, "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id"))


def customer_persons(raw_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per person with the number of their customer ids and all their orders.

    An order placed under two ids of one person counts once.  Lines of
    customers that are not in raw_customers count nowhere.
    """
    people = checkpointed(person_ids(raw_customers))
    bought = F.col("order_purchase_timestamp")
    # One row per customer and order first: a customer with very many lines shrinks before the join.
    orders = stg_orders.groupBy("customer_id", "order_id").agg(
        F.min(bought).alias("first_at"), F.max(bought).alias("last_at"), F.sum(line_total_cents()).alias("cents"))
    spent = orders.join(people, "customer_id").groupBy("person_id").agg(
        F.countDistinct("order_id").alias("total_orders"), F.min("first_at").alias("first_order_at"),
        F.max("last_at").alias("last_order_at"), dollars_from_cent_sum("cents").alias("dollars"))
    ids = people.groupBy("person_id").agg(F.count("*").alias("customer_ids"))
    return ids.join(spent, "person_id", "left").select(
        "person_id", "customer_ids", F.coalesce("total_orders", F.lit(0).cast("long")).alias("total_orders"),
        "first_order_at", "last_order_at", F.coalesce("dollars", F.lit(0.0)).alias("lifetime_total_dollars"))


def plain_spelling(name: str) -> str:
    """The name without combining marks, with single spaces between words and none around them."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return WHITE_SPACE.sub(" ", letters).strip(" ")


def city_names(stg_customers: DataFrame) -> DataFrame:
    """(customer_city, customers, city_name): the most used spelling of the city for every spelling.

    Spellings that differ only in accents and white space name one city.
    Ties go to the smallest spelling.  Spark has no function for canonical
    decomposition, so Python works on the distinct spellings alone.
    """

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_spelling)

    spellings = stg_customers.where("customer_city is not null").groupBy("customer_city").agg(
        F.count("*").alias("customers"))
    spellings = checkpointed(spellings.withColumn("plain", plain("customer_city")))
    best = spellings.groupBy("plain").agg(
        F.min(F.struct((-F.col("customers")).alias("n"), "customer_city"))["customer_city"].alias("city_name"))
    return spellings.join(best, "plain").select("customer_city", "customers", "city_name")
