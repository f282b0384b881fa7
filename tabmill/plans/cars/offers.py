"""Parsing offers from landed files and deduplicating them by model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.numbers import round_half_even
from tabmill.operators.filters import dedup_keep_first
from tabmill.sources import landing

MODEL = "car_model"
OFFER_SCHEMA = {
    MODEL: "string",
    "year_of_manufacture": "int",
    "price": "double",
    "fuel": "string",
}
LINEAGE_SCHEMA = {"file_name": "string", "record_no": "int"}
CATALOG_SCHEMA = {**OFFER_SCHEMA, **LINEAGE_SCHEMA, "offers": "bigint"}
LANDING_ORDER = ("landed_at", *LINEAGE_SCHEMA)


def file_format_order() -> list[Column | str]:
    """Return sort keys that order by file format (CSV, JSON, XML), then by file name and record number."""
    return [landing.format_rank(F.col("file_name")), *LINEAGE_SCHEMA]


def parse_files(files: DataFrame) -> DataFrame:
    """Parse the files into valid and corrupt records, omitting the landing time."""
    return landing.parse_files(files.select("file_name", "body"), OFFER_SCHEMA)


def extract_offers(files: DataFrame) -> DataFrame:
    """Return every offer with its source file name and record number."""
    return landing.get_valid_records(parse_files(files))


def deduplicate_offers(
    parsed_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first offer per model, with its price rounded and the model's offer count in ``offers``.

    Corrupt records pass through as individual rows, so the files only need to be parsed once for both outputs.
    """
    corrupt_record_key = F.when(
        F.col("unreadable").isNotNull(), F.concat_ws(":", *LINEAGE_SCHEMA)
    )
    keyed_df = parsed_df.withColumn("line", corrupt_record_key)
    deduped_df = dedup_keep_first(
        keyed_df, [MODEL, "line"], order_by, [F.count("*").alias("offers")]
    )
    return deduped_df.withColumn("price", round_half_even(F.col("price"))).select(
        *CATALOG_SCHEMA, "unreadable"
    )


def build_catalog(parsed_df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Apply :func:`deduplicate_offers` to the valid records of a batch or streaming DataFrame."""
    return deduplicate_offers(
        parsed_df.filter(F.col("unreadable").isNull()), order_by
    ).select(*CATALOG_SCHEMA)


def merge_catalogs(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows to upsert into the catalog, keeping each model's first offer by :func:`file_format_order`."""
    new_models = new_df.select(F.col(MODEL).alias("new_model"))
    matched_df = existing_df.join(
        new_models, F.col(MODEL).eqNullSafe(F.col("new_model")), "left_semi"
    )
    union_df = matched_df.unionByName(new_df).withColumnRenamed("offers", "part")
    return dedup_keep_first(
        union_df, MODEL, file_format_order(), [F.sum("part").alias("offers")]
    ).select(*CATALOG_SCHEMA)


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's format and counts of records, incomplete records, corrupt JSON lines and distinct models."""
    file_format = landing.file_format(F.col("file_name"))
    is_valid = F.col("unreadable").isNull()
    has_nulls = F.expr(" or ".join(f"{name} is null" for name in OFFER_SCHEMA))
    counts = [
        F.count_if(is_valid).alias("records"),
        F.count_if(is_valid & has_nulls).alias("incomplete_records"),
        F.count_if(~is_valid & (file_format == "json")).alias("broken_lines"),
        F.count_distinct(MODEL).alias("distinct_models"),
    ]
    listing_df = files.select("file_name", file_format.alias("file_format"))
    return listing_df.join(
        parse_files(files).groupBy("file_name").agg(*counts), "file_name", "left"
    ).fillna(0)
