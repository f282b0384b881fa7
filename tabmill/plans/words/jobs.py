"""Entry points for the word count jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.functions.text import to_string_literal
from tabmill.operators.words import MIN_COUNT, word_count
from tabmill.sources.filesystem import require_absent
from tabmill.sources.inputs import Source, read_lines
from tabmill.sources.sinks import write_text
from tabmill.streaming.folders import run_stream, read_text_stream
from tabmill.streaming.tables import UpsertTable
from tabmill.workspace import materialize


def save_word_counts(
    spark: SparkSession, texts: Source, output: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Write one line per frequent word, e.g. ``('word', 3)``. The output folder must not already exist."""
    require_absent(spark, output)
    counts = materialize(word_count(read_lines(spark, texts), "raw_line", min_count))
    write_text(counts, output, "(%s, %d)", to_string_literal(F.col("word")), "n")
    return counts


def stream_word_counts(
    spark: SparkSession,
    texts: Source,
    output: str,
    min_count: int = MIN_COUNT,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the counts of frequent words as new text arrives.

    ``texts`` is a folder of text files or a stream of lines. Words are counted in streaming state but not
    written until they reach ``min_count``.
    """
    lines = read_text_stream(spark, texts) if isinstance(texts, str) else texts
    table = UpsertTable(
        spark, f"{output}/counts", {"word": "string", "n": "bigint"}, "word"
    )
    run_stream(
        word_count(lines, "raw_line", min_count),
        table.upsert,
        output,
        "update",
        interval,
    )
    return table.read()
