"""Job entry points for the car offers dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.operators.lookup import Lookup
from tabmill.operators.profiling import table_shape
from tabmill.operators.ranking import add_row_id
from tabmill.plans.cars import offers
from tabmill.plans.cars.offers import (
    CATALOG_SCHEMA,
    MODEL,
    OFFER_SCHEMA,
    LINEAGE_SCHEMA,
)
from tabmill.sources import landing
from tabmill.sources.inputs import Source, read_files, read_records
from tabmill.sources.tables import FolderTables, write_report
from tabmill.streaming.folders import run_stream, read_whole_file_stream
from tabmill.streaming.tables import AppendTable, UpsertTable
from tabmill.workspace import materialize

_LEDGER_SCHEMA = {"file_name": "string", "landed_at": "timestamp_ntz"}


def consolidate_folder(spark: SparkSession, files: Source, staging: str) -> DataFrame:
    """Overwrite the staging table with one offer per model, and quarantine corrupt records."""
    tables = FolderTables(spark, staging)
    parsed_df = read_records(spark, files, OFFER_SCHEMA)
    deduped_df = materialize(
        offers.deduplicate_offers(parsed_df, offers.file_format_order())
    )
    catalog = landing.get_valid_records(deduped_df)
    tables.replace("unreadable_lines", landing.get_corrupt_records(deduped_df))
    staged_df = tables.replace("offers", catalog.drop("offers"))

    extracted_shape = catalog.agg(
        F.coalesce(F.sum("offers"), F.lit(0)).alias("total_rows"),
        F.lit(len(LINEAGE_SCHEMA | OFFER_SCHEMA)).alias("total_columns"),
        F.lit("extracted").alias("step"),
    )
    staged_shape = table_shape(staged_df).withColumn("step", F.lit("staged"))
    write_report(tables, "shapes", extracted_shape.unionByName(staged_shape))
    return staged_df


def merge_new_files(spark: SparkSession, files: Source, output: str) -> DataFrame:
    """Incrementally merge unprocessed files into the stored catalog, and return the catalog.

    A batch is committed once its files are recorded in the ledger, which is written last. If a run fails before
    that, the next run reads the catalog as of the last committed batch and reprocesses the files.
    """
    catalog = UpsertTable(spark, f"{output}/catalog", CATALOG_SCHEMA, MODEL)
    ledger = AppendTable(spark, f"{output}/merged_files", _LEDGER_SCHEMA)
    last_batch_id = max(ledger.batches(), default=-1)

    pending = Lookup.of(
        read_files(spark, files)
        .select(*_LEDGER_SCHEMA)
        .join(ledger.read(), "file_name", "left_anti")
    )
    min_landed_at = pending.table.agg(F.min("landed_at").cast("string")).first()[0]
    if min_landed_at is None:
        return catalog.read(last_batch_id)

    def filter_pending(df: DataFrame) -> DataFrame:
        # The landing time filter is pushed down to the scan, so the contents of older files are not reread.
        recent_df = df.filter(F.col("landed_at") >= min_landed_at)
        return pending.attach(
            recent_df, {name: F.col(name) for name in _LEDGER_SCHEMA}, "inner"
        )

    new_df = materialize(
        offers.build_catalog(
            read_records(spark, files, OFFER_SCHEMA, filter_pending),
            offers.file_format_order(),
        )
    )
    catalog.upsert(
        offers.merge_catalogs(catalog.read(last_batch_id), new_df), last_batch_id + 1
    )
    ledger.append(pending.table, last_batch_id + 1)
    return catalog.read(last_batch_id + 1)


def backfill_catalog(
    spark: SparkSession, files: Source, output: str, batches: int = 3
) -> DataFrame:
    """Backfill in landing order, in batches with similar file counts, so a failure loses at most one batch."""
    files = read_files(spark, files)
    ranked_files = add_row_id(
        files.select(*_LEDGER_SCHEMA), ["landed_at", "file_name"], "place"
    )
    count = ranked_files.count()
    landed_at = F.col("landed_at")
    bounds = ranked_files.filter(
        F.col("place").isin(
            [count * batch // batches - 1 for batch in range(1, batches)]
        )
    )
    for _, end_time, end_file in sorted(
        bounds.select("place", landed_at.cast("string"), "file_name").collect()
    ):
        within_bound = (landed_at <= end_time) & (
            (landed_at < end_time) | (F.col("file_name") <= end_file)
        )
        merge_new_files(spark, files.filter(within_bound), output)
    return merge_new_files(spark, files, output)


def stream_catalog(
    spark: SparkSession, files: Source, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the earliest offer by landing time and a running offer count for each model.

    ``files`` is a landing folder or a stream of its files. A late-arriving file can still replace a stored offer.
    """
    stream = read_whole_file_stream(spark, files) if isinstance(files, str) else files
    catalog = UpsertTable(spark, f"{output}/catalog", CATALOG_SCHEMA, MODEL)
    updates = offers.build_catalog(
        landing.parse_files(stream, OFFER_SCHEMA), offers.LANDING_ORDER
    )
    run_stream(updates, catalog.upsert, output, "update", interval)
    return catalog.read()
