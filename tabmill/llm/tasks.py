"""Runs this package's NumPy and Arrow code inside Spark tasks, on text batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tabmill.llm.arrays import lengths_to_offsets
from tabmill.sources.filesystem import qualify_path, write_bytes
from tabmill.workspace import scratch_folder

_SLICE_BYTES = 1 << 20
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def write_shared_file(
    spark: SparkSession, label: str, extension: str, content: bytes
) -> str:
    """Write a new file to the shared scratch directory, which all executors can read, and return its path."""
    path = qualify_path(spark, f"{scratch_folder(spark, label)}.{extension}")
    write_bytes(spark, path, content)
    return path


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    spark.sparkContext.addPyFile(
        write_shared_file(spark, package_dir.name, "zip", buffer.getvalue())
    )
    _shipped_contexts.add(spark.sparkContext)


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly ``slice_bytes`` bytes, without splitting any text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield texts[start:end].cast(pa.string())


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``kernel`` to slices of a text column in an Arrow UDF. It must return one value per text."""
    ship_package(SparkSession.active())

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, iter_text_slices(texts))

    return F.arrow_udf(apply_kernel, result_type)(sanitise_text(text))
