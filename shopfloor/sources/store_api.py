"""The store API: landed response log to raw store records.

The store API answers one request per store id. Every HTTP response is
landed once as ``(store_id, fetched_at, status, body)``; the raw store table
is derived from that log by a latest-wins merge per store id, so a refetch
replaces an older answer and failed attempts never reach the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fields of a successful store answer, in the order the API sends them.
STORE_FIELDS = ("index", "address", "longitude", "lat", "locality", "store_code",
                "staff_numbers", "opening_date", "store_type", "latitude",
                "country_code", "continent")
STORE_BODY_SCHEMA = ", ".join(
    f"{name} {'bigint' if name == 'index' else 'string'}" for name in STORE_FIELDS)
HTTP_OK = 200


def successful_responses(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("status") == HTTP_OK)


def decode_store_body(body: F.Column) -> F.Column:
    """The fields of a store answer as columns, taken as text exactly as sent (index as a long).

    The generator keeps the parsed answer whole; selecting its fields would parse the body once for each.
    """
    return F.inline(F.array(F.from_json(body, STORE_BODY_SCHEMA)))


def latest_bodies(responses: DataFrame) -> DataFrame:
    """store_id and the body of its latest successful answer.

    ``max_by`` is a partial aggregate, so each task reduces its rows before
    the shuffle and a store answered many times costs one row per task.
    """
    return (successful_responses(responses)
            .groupBy("store_id")
            .agg(F.max_by("body", "fetched_at").alias("body")))


def parse_store_responses(responses: DataFrame) -> DataFrame:
    """One raw store record per store id, the latest successful answer winning."""
    latest = latest_bodies(responses)
    return latest.select("store_id", decode_store_body(F.col("body")))


def store_history(responses: DataFrame) -> DataFrame:
    """Every version of each store's record with the time span in which it held.

    A successful answer starts a version if any field differs from the answer before it. Of differing answers at one
    instant, the order of their fields decides which comes first. Answers are compared within calendar days, and a
    day's first answer with the last one of the store's day before, so a store fetched very often is spread over its
    days.
    """
    record = F.struct(*[F.col(name) for name in STORE_FIELDS])
    answers = (successful_responses(responses).select("store_id", "fetched_at", "body").distinct()
               .select("store_id", "fetched_at", decode_store_body(F.col("body")))
               .select("store_id", "fetched_at", F.to_date("fetched_at").alias("day"), record.alias("record")))
    in_day = Window.partitionBy("store_id", "day").orderBy("fetched_at", "record")
    last = answers.groupBy("store_id", "day").agg(F.max(F.struct("fetched_at", "record")).alias("last"))
    carried = last.select("store_id", "day", F.lag("last.record").over(
        Window.partitionBy("store_id").orderBy("day")).alias("carried"))
    before = answers.withColumn("before", F.lag("record").over(in_day)).join(carried, ["store_id", "day"])
    changes = before.where(~F.coalesce("before", "carried").eqNullSafe(F.col("record")))
    versions = Window.partitionBy("store_id").orderBy("fetched_at", "record")
    return changes.select(
        "store_id", F.row_number().over(versions).cast("long").alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(versions).alias("valid_to"), "record.*")


def store_versions(responses: DataFrame) -> DataFrame:
    """Stores whose successful answers changed between fetches, with the fetch span."""
    ok = successful_responses(responses)
    return (ok.groupBy("store_id")
            .agg(F.count_distinct("body").alias("versions"),
                 F.min("fetched_at").alias("first_fetch"),
                 F.max("fetched_at").alias("last_fetch"))
            .where(F.col("versions") >= 2))
