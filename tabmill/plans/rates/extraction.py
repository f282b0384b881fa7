"""Extract smoking rates from fetched HTML pages.

A ``table`` page has an age band and its rate in each row of its second table. A ``cards`` page lists
sentences like ``About 12 in each 100 adult men (11.8%)``, by sex in its third card and by age in its fourth.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.text import parse_decimal
from tabmill.operators.filters import dedup_keep_first, drop_missing, filter_equals
from tabmill.operators.joins import union_all
from tabmill.operators.pages import html_list_items, html_table_rows
from tabmill.operators.ranges import (
    expand_ranges,
    extract_keyed_rate,
    parse_range_label,
)
from tabmill.sources.inputs import TableInput
from tabmill.workspace import materialize

PAGES_INPUT = TableInput(
    {
        "page_id": "bigint",
        "area": "string",
        "layout": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "html": "string",
    },
    multiline=True,
)
TABLE, CARDS = "table", "cards"
NATIONAL = "national"

# Locations of the values to extract (zero-based): table and cell, card and item CSS class, word positions.
_RATE_TABLE, _RATE_CELL = 1, 9
_TOPIC_LISTS = {"sex": (2, "main"), "age": (3, None)}
_SEX_WORD, _SEX_RATE_WORD = 6, 7
_AGE_WORD, _AGE_RATE_WORD = 7, 9


def _filter_fetched_pages(pages: DataFrame, layout: str | tuple[str, ...]) -> DataFrame:
    return filter_equals(pages, layout=layout, http_status=200).filter(
        F.col("html").isNotNull()
    )


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract the ``age_label`` and ``rate`` of each row on ``table`` pages."""
    rows = html_table_rows(
        _filter_fetched_pages(pages, TABLE).select("page_id", "html"),
        "html",
        _RATE_TABLE,
        _RATE_CELL,
    )
    rate = parse_decimal(F.col("cell_text")).alias("rate")
    return rows.select("page_id", "item_no", F.col("label").alias("age_label"), rate)


def extract_card_items(
    pages: DataFrame, topics: tuple[str, ...] = tuple(_TOPIC_LISTS)
) -> DataFrame:
    """Extract the list items for each ``topic`` from ``cards`` pages."""
    selectors = {topic: _TOPIC_LISTS[topic] for topic in topics}
    return html_list_items(
        _filter_fetched_pages(pages, CARDS).select("page_id", "html"), "html", selectors
    )


def extract_rates_by_sex(pages: DataFrame) -> DataFrame:
    """Extract rates from ``cards`` pages and deduplicate by page and sex, keeping the last occurrence."""
    parsed_items = extract_keyed_rate(
        extract_card_items(pages, ("sex",)), "item_text", _SEX_WORD, _SEX_RATE_WORD
    )
    rates = parsed_items.select("page_id", F.col("key").alias("sex"), "item_no", "rate")
    return dedup_keep_first(rates, ["page_id", "sex"], [-F.col("item_no")]).drop(
        "item_no"
    )


def extract_age_bands(pages: DataFrame) -> DataFrame:
    """Extract age bands and their rates from both layouts, skipping any that cannot be parsed."""
    items = extract_card_items(pages, ("age",))
    parsed_items = extract_keyed_rate(
        items, "item_text", _AGE_WORD, _AGE_RATE_WORD, "and older"
    )
    bands_by_layout = {
        TABLE: parse_range_label(
            drop_missing(extract_table_rows(pages), "rate"), "age_label", "and over"
        ),
        CARDS: parse_range_label(parsed_items, "key", "and older"),
    }
    band_cols = [F.col("low").alias("min_age"), F.col("high").alias("max_age"), "rate"]
    return union_all(
        [
            df.select("page_id", "item_no", F.lit(name).alias("layout"), *band_cols)
            for name, df in bands_by_layout.items()
        ]
    )


def extract_rates_by_age(pages: DataFrame) -> DataFrame:
    """Expand age bands to one rate per page and age. Where bands overlap, the later one takes precedence."""
    # Bands overlap only within a page, so repartition before exploding to avoid shuffling far more rows afterwards.
    bands = extract_age_bands(pages).repartition("page_id")
    return expand_ranges(
        bands, "min_age", "max_age", order="item_no", name="age", by="page_id"
    )


def get_latest_pages(pages: DataFrame, area: str = NATIONAL) -> DataFrame:
    """Return the latest successfully fetched page per layout for ``area``."""
    latest_page_id = F.max_by("page_id", F.struct("fetched_at", "page_id"))
    area_pages = filter_equals(_filter_fetched_pages(pages, (TABLE, CARDS)), area=area)
    page_ids = [
        page_id
        for _, page_id in area_pages.groupBy("layout").agg(latest_page_id).collect()
    ]
    return materialize(filter_equals(pages, page_id=page_ids))


def _rate_columns(pivot_col: str, values: tuple[str, ...]) -> list[Column]:
    return [
        F.max(F.when(F.col(pivot_col) == value, F.col("rate"))).alias(f"{value}_rate")
        for value in values
    ]


def smoking_rates(pages: DataFrame, area: str = NATIONAL) -> DataFrame:
    """Return one row per age with the latest ``table_rate``, ``cards_rate``, ``men_rate`` and ``women_rate``."""
    latest_pages = get_latest_pages(pages, area)
    sex_rates = extract_rates_by_sex(latest_pages).agg(
        F.struct(*_rate_columns("sex", ("men", "women")))
    )
    age_rates = (
        extract_rates_by_age(latest_pages)
        .groupBy("age")
        .agg(*_rate_columns("layout", (TABLE, CARDS)))
    )
    return age_rates.withColumn("sexes", sex_rates.scalar()).select(
        *age_rates.columns, "sexes.*"
    )
