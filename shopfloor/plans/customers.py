"""Customers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.sequence import share_bounds

SCORES = 5
MEASURES = {"recency_score": "last_sale", "frequency_score": "purchases", "revenue_score": "revenue"}


def customer_totals(star_lines: DataFrame) -> DataFrame:
    """Per customer: the latest sale, distinct purchase instants, and exact revenue (0 without any).

    Lines are first reduced to one row for each customer and instant, inside each task where it can.
    """
    instants = star_lines.where("user_uuid is not null").groupBy("user_uuid", "sale_instant").agg(
        F.sum("revenue").alias("revenue"))
    return instants.groupBy("user_uuid").agg(
        F.max("sale_instant").alias("last_sale"), F.count("sale_instant").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))


def score_customers(customers: DataFrame) -> DataFrame:
    """``customer_totals`` with three scores from 1 to 5, by the share of customers with strictly smaller values.

    Equal values share a score. ``customers`` is read several times, so it should be a written table.
    """
    scores = []
    for score, measure in MEASURES.items():
        # Scores rise at four values; comparing with them needs no global order of the customers.
        passed = [(F.col(measure) >= F.lit(bound)).cast("int") for bound in share_bounds(customers, measure, SCORES)]
        scores.append(sum(passed, F.lit(1)).cast("int").alias(score))
    return customers.select("user_uuid", "last_sale", "purchases", F.col("revenue").cast("double").alias("revenue"), *scores)
