"""Deduplicate runs of lines across a corpus using content-defined chunking.

A rolling hash is computed over each text's line hashes, and chunk boundaries are placed at its local minima.
Boundaries depend only on nearby lines, so a passage is chunked the same way wherever it appears. They rarely
align with the ends of the passage, so minimal paragraph-length runs of lines are also treated as chunks. Chunks
are first counted by hash. Only those with a repeated hash are shuffled with their content for exact comparison.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import let, alias_columns, struct_of
from tabmill.operators.lookup import Lookup
from tabmill.workspace import materialize_to_parquet

_DOCUMENT_KEY = ("doc_order", "text_hash")
_CHUNK_POSITION_COLUMNS = (*_DOCUMENT_KEY, "first_line", "n_lines")
_MAX_DOC_ID = (1 << 63) - 1


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for chunking text. Lines end at a line feed; blank lines are not counted and don't affect boundaries.

    A gap between lines is a boundary if its rolling hash is lower than those of the ``reach`` gaps on either side.
    Chunks therefore have more than ``reach`` lines, and ``2 * reach + 1`` on average. A run of more than
    ``paragraph_words`` words is a paragraph, regardless of line wrapping, and is also covered by its own chunks.
    Chunks smaller than ``least_bytes``, such as two closing brackets, are not deduplicated.
    """

    reach: int = 1
    paragraph_words: int = 50
    least_bytes: int = 20

    def __post_init__(self) -> None:
        if self.reach < 1:
            raise ValueError("reach must be at least 1.")

    def chunks(self, lines: Column) -> Column:
        """Return the zero-based ``first_line`` and ``n_lines`` of each content-defined chunk in an array of lines."""
        return let(
            _non_blank_line_indices(lines),
            lambda line_indices: self._runs(lines, line_indices),
        )

    def paragraphs(self, lines: Column) -> Column:
        """Return chunks for the shortest paragraph starting at each line and the shortest ending at each line.

        These chunks overlap, and those inside a longer paragraph cover it from its first line to its last.
        """

        def build_chunks(line_indices: Column) -> Column:
            word_counts = F.transform(
                line_indices, lambda index: F.regexp_count(lines[index], F.lit(r"\S+"))
            )
            return F.transform(
                let(word_counts, self._spans),
                lambda span: _line_span(line_indices, span.start, span.end),
            )

        return let(_non_blank_line_indices(lines), build_chunks)

    def _spans(self, words: Column) -> Column:
        """Return the ``[start, end)`` span of each minimal paragraph, given the word count of each non-blank line."""
        min_words = self.paragraph_words + 1

        def count_lines_needed(word_counts: Column) -> Column:
            """Return how many leading lines are needed to form a paragraph, or null if there are too few words.

            Every line has at least one word, so ``min_words`` lines are always sufficient.
            """

            def add_line(acc: Column, count: Column) -> Column:
                updated = struct_of(words=acc.words + count, lines=acc.lines + 1)
                return F.when(acc.words < min_words, updated).otherwise(acc)

            initial = struct_of(words=0, lines=0)
            return F.aggregate(
                word_counts,
                initial,
                add_line,
                lambda acc: F.when(acc.words >= min_words, acc.lines),
            )

        def find_span_starting_at(gap: Column) -> Column:
            return struct_of(
                start=gap,
                end=gap + count_lines_needed(F.slice(words, gap + 1, min_words)),
            )

        def find_span_ending_at(gap: Column) -> Column:
            count = F.least(gap, F.lit(min_words))
            return struct_of(
                start=gap
                - count_lines_needed(F.reverse(F.slice(words, gap - count + 1, count))),
                end=gap,
            )

        def add_missing_spans(spans: Column) -> Column:
            """Add a span for each missing end position. Existing end positions already have their shortest span."""
            missing_ends = F.array_except(
                _integer_range(F.lit(1), F.size(words)), spans["end"]
            )
            return F.concat(spans, F.transform(missing_ends, find_span_ending_at))

        spans = let(
            F.transform(_integer_range(F.lit(0), F.size(words)), find_span_starting_at),
            add_missing_spans,
        )
        return F.filter(
            spans, lambda span: span.start.isNotNull() & span.end.isNotNull()
        )

    def _runs(self, lines: Column, line_indices: Column) -> Column:
        """Split the lines at ``line_indices`` into chunks. Gap ``g`` precedes the g-th of those lines."""

        def split_at_boundaries(boundaries: Column) -> Column:
            starts = F.array_prepend(boundaries, 0)
            ends = F.array_append(boundaries, F.size(line_indices))
            return F.zip_with(
                starts, ends, lambda start, end: _line_span(line_indices, start, end)
            )

        boundaries = let(
            F.transform(line_indices, lambda index: F.xxhash64(lines[index])),
            self._boundaries,
        )
        return F.filter(
            let(boundaries, split_at_boundaries), lambda chunk: chunk.n_lines > 1
        )

    def _boundaries(self, hashes: Column) -> Column:
        def rolling_hash(gap: Column) -> Column:
            """Return the cyclic polynomial hash of the two lines around a gap."""
            rotated = F.shiftleft(hashes[gap - 1], 1).bitwiseOR(
                F.shiftrightunsigned(hashes[gap - 1], 63)
            )
            return rotated.bitwiseXOR(hashes[gap])

        offsets = [offset for offset in range(-self.reach, self.reach + 1) if offset]
        gaps = _integer_range(
            F.lit(self.reach + 1), F.size(hashes) - 2 * self.reach - 1
        )
        return F.filter(
            gaps,
            lambda gap: rolling_hash(gap)
            < F.least(*[rolling_hash(gap + offset) for offset in offsets]),
        )


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the zero-based ``removed_lines`` for each input row.

    The first occurrence of byte-identical chunks is kept, ordered by ``doc_id`` (nulls last) and then by position,
    so no line is removed from the corpus entirely. A chunk that overlaps the first occurrence is not a duplicate
    of it. A repeated run of lines with more than ``paragraph_words`` words is removed in full. An isolated short
    repeated line is kept, as are the lines of a shorter passage that share a chunk with other text. Texts without
    duplicates, including null and empty ones, are unchanged, and texts with only duplicates become empty. Rows
    with the same ID and text are treated as one document.
    """
    marked_df = _mark_duplicate_lines(docs, chunking)
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return marked_df.select(
        "row.doc_id",
        _remaining_text().alias("text"),
        removed_lines.alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    chunking: ChunkingSettings = ChunkingSettings(),
    length: str = "n_chars",
) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_chunks`, but keep all columns and drop documents that become empty.

    If the column named by ``length`` exists, it is updated with the new character count of each changed text.
    """
    cleaned_df = _mark_duplicate_lines(docs, chunking).withColumn(
        "left", _remaining_text()
    )
    is_unchanged = F.col("removed_lines").isNull()
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("left")
    }
    if length in columns:
        char_count = F.length("left").cast(docs.schema[length].dataType)
        columns[length] = F.when(is_unchanged, columns[length]).otherwise(char_count)
    return cleaned_df.filter(is_unchanged | (F.col("left") != "")).select(
        *alias_columns(columns)
    )


def _mark_duplicate_lines(docs: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    """Return each input ``row`` with its ``removed_lines``, which is null if there are no lines to remove."""
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias(
            "doc_order"
        ),
        F.xxhash64("text").alias("text_hash"),
    )
    texts_df = keyed_df.select(*_DOCUMENT_KEY, "row.text")
    join_keys = {name: F.col(name) for name in _DOCUMENT_KEY}

    def explode_chunks(df: DataFrame, chunks: Column) -> DataFrame:
        return df.withColumn("lines", F.split("text", "\n")).select(
            *_DOCUMENT_KEY, F.inline(chunks)
        )

    def add_content(chunk: Column) -> Column:
        return chunk.withField(
            "content",
            F.array_join(F.slice("lines", chunk.first_line + 1, chunk.n_lines), "\n"),
        )

    chunk_array = F.transform(
        F.concat(chunking.chunks(F.col("lines")), chunking.paragraphs(F.col("lines"))),
        add_content,
    )
    chunks_df = explode_chunks(texts_df, chunk_array).filter(
        F.octet_length("content") >= chunking.least_bytes
    )
    hashed_df = materialize_to_parquet(
        chunks_df.select(*_CHUNK_POSITION_COLUMNS, _chunk_hash().alias("hash")),
        "line_chunks",
    )
    duplicate_hashes = Lookup.of(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates_df = materialize_to_parquet(
        duplicate_hashes.attach(hashed_df, {"hash": F.col("hash")}, "inner").drop(
            "hash"
        ),
        "suspect_chunks",
    )

    positions = F.sort_array(F.collect_set(F.struct("n_lines", "first_line")))
    candidate_docs_df = Lookup.of(
        candidates_df.groupBy(*_DOCUMENT_KEY).agg(positions.alias("chunks"))
    ).attach(texts_df, join_keys, "inner")
    contents_df = explode_chunks(
        candidate_docs_df, let(F.transform("chunks", add_content), _with_overlaps)
    )
    first_occurrences_df = contents_df.groupBy(_chunk_hash(), "content").agg(
        F.min(F.struct(*_CHUNK_POSITION_COLUMNS, "overlaps")).alias("place")
    )
    retained_df = first_occurrences_df.select("place.*").withColumn(
        "first_line", F.explode("overlaps")
    )

    line_indices = F.flatten(
        F.collect_set(_integer_range(F.col("first_line"), F.col("n_lines")))
    )
    duplicates_df = candidates_df.distinct().join(
        retained_df, list(_CHUNK_POSITION_COLUMNS), "left_anti"
    )
    removals_df = duplicates_df.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.array_distinct(line_indices)).alias("removed_lines")
    )
    return Lookup.of(removals_df).attach(keyed_df, join_keys)


def _with_overlaps(chunks: Column) -> Column:
    """Add ``overlaps`` to each chunk: the ``first_line`` of every identical chunk starting within it, including itself.

    The chunks must come from a single text and be sorted by ``n_lines``, then ``first_line``.
    """

    def add_overlaps(chunk: Column, index: Column) -> Column:
        def is_overlapping_copy(other: Column) -> Column:
            return (other.first_line < chunk.first_line + chunk.n_lines) & (
                other.content == chunk.content
            )

        return chunk.withField(
            "overlaps",
            F.filter(F.slice(chunks, index + 1, chunk.n_lines), is_overlapping_copy)[
                "first_line"
            ],
        )

    return F.transform(chunks, add_overlaps)


def _non_blank_line_indices(lines: Column) -> Column:
    return F.filter(
        _integer_range(F.lit(0), F.size(lines)), lambda index: lines[index].rlike(r"\S")
    )


def _line_span(line_indices: Column, start: Column, end: Column) -> Column:
    first_line = F.get(line_indices, start)
    return struct_of(
        first_line=first_line, n_lines=F.get(line_indices, end - 1) - first_line + 1
    )


def _chunk_hash() -> Column:
    return F.xxhash64("content")


def _integer_range(start: Column, count: Column) -> Column:
    return F.when(count > 0, F.sequence(start, start + count - 1)).otherwise(F.array())


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            _integer_range(F.lit(0), F.size(lines)), "removed_lines"
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    remaining = let(F.split("row.text", "\n"), join_remaining_lines)
    cleaned_text = let(
        remaining, lambda text: F.when(text.rlike(r"\S"), text).otherwise("")
    )
    return F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(
        cleaned_text
    )
