"""BPE encoding and decoding, with a precompiled lexicon of frequent words to speed up encoding.

Spark counts the words in the corpus. The most frequent are encoded once and compiled into a transducer that
every executor memory-maps. Encoding looks up their token ids and applies BPE merges only to the other words.
The lexicon affects speed but never the token ids, so it can be reused on any corpus.
"""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.llm.arrays import concat_lists
from tabmill.llm.tasks import (
    map_texts,
    write_shared_file,
    ship_package,
    iter_text_slices,
    sanitise_text,
)
from tabmill.llm.transducer import Transducer, compile_transducer
from tabmill.llm.word_bpe import load_word_bpe

_COUNT_BATCH_BYTES = 8 << 20
_MAX_ENTRY_BYTES = 64


@dataclass(frozen=True)
class Lexicon:
    """A broadcast tokenizer definition and the name of the transducer file distributed to the executors."""

    definition: Broadcast[str]
    file_name: str

    @classmethod
    def build(
        cls, docs: DataFrame, tokenizer_path: str, size: int = 50_000
    ) -> "Lexicon":
        """Compile the special tokens and the ``size`` most frequent words, breaking ties alphabetically.

        ``tokenizer_path`` points to the ``tokenizer.json`` of a BPE model with end-of-word markers. Words longer
        than 64 bytes are excluded to bound the file size, and are merged at encoding time instead.
        """
        spark = docs.sparkSession
        tokenizer_json = Path(tokenizer_path).read_text("utf-8")
        tokenizer = load_word_bpe(tokenizer_json)
        definition = spark.sparkContext.broadcast(tokenizer_json)
        counts = _count_words(docs, definition).filter(
            F.octet_length("word") <= _MAX_ENTRY_BYTES
        )
        words = (
            counts.orderBy(F.desc("n"), "word")
            .limit(size)
            .toArrow()["word"]
            .to_pylist()
        )

        entries = dict(
            zip(words, tokenizer.merge(pa.array(words, pa.string())).tolist())
        )
        entries |= {
            token: [token_id] for token, token_id in tokenizer.added_tokens.items()
        }
        path = write_shared_file(spark, "lexicon", "fst", compile_transducer(entries))
        spark.sparkContext.addFile(path)
        return cls(definition, posixpath.basename(path))

    def encode(self, text: Column | str = "text") -> Column:
        """Encode each full text to the same ids as the ``tokenizers`` library, without adding special tokens.

        Null, empty or blank text produces no ids. Each row is encoded independently, regardless of other columns.
        """
        return map_texts(self._ids, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated tokens like ``tokenizers``, keeping special tokens. Null is treated as empty."""
        return F.arrow_udf(self._spell, "string")(ids)

    def round_trip(self, text: Column | str = "text") -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, computed in a single Python UDF pass."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._ids(texts)
            return pa.StructArray.from_arrays(
                [ids, self._spell(ids)], ["ids", "decoded"]
            )

        return map_texts(
            encode_and_decode, "struct<ids: array<int>, decoded: string>", text
        )

    def _spell(self, ids: pa.Array) -> pa.Array:
        return load_word_bpe(self.definition.value).spell(ids)

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        tokenizer = load_word_bpe(self.definition.value)
        chunks = pc.ascii_split_whitespace(texts)
        dict_encoded = chunks.flatten().dictionary_encode()
        words = tokenizer.words(dict_encoded.dictionary)

        lexicon_ids, in_lexicon = Transducer.open(
            SparkFiles.get(self.file_name)
        ).translate(words.flatten())
        merged_ids = tokenizer.merge(words.flatten().filter(~in_lexicon))
        source_indices = np.where(
            in_lexicon,
            np.arange(len(in_lexicon)),
            len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
        )
        chunk_ids = concat_lists(
            pa.concat_arrays([lexicon_ids, merged_ids]).take(source_indices),
            words.offsets,
        )
        return concat_lists(chunk_ids.take(dict_encoded.indices), chunks.offsets)


def _count_words(docs: DataFrame, definition: Broadcast[str]) -> DataFrame:
    """Count each ``word``. Chunks are pre-aggregated per slice, so each distinct chunk is normalised once."""
    ship_package(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"], _COUNT_BATCH_BYTES):
                chunks, counts = (
                    pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
                )
                words = load_word_bpe(definition.value).words(chunks)
                occurrences = pa.table(
                    {
                        "word": words.flatten(),
                        "n": counts.take(words.value_parent_indices()),
                    }
                )
                word_counts = occurrences.group_by("word", use_threads=False).aggregate(
                    [("n", "sum")]
                )
                yield from word_counts.rename_columns({"n_sum": "n"}).to_batches()

    partial_counts = docs.select(sanitise_text().alias("text")).mapInArrow(
        count_partition, "word string, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
