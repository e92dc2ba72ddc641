"""Shared helpers for operators that read whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Bytes of text handled at once inside a task, so that working memory doesn't follow the batch.
CHUNK_BYTES = 4_000_000
BATCH_ROWS = 2_000


def slices(batch: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of an array's values, each of about ``limit`` bytes (or list items) or one longer value."""
    length = pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
    sizes = length(batch).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    run = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(batch)] if len(batch) else []
    yield from zip(cuts, cuts[1:])


def text_column(text: str | Column, schema: str, prepare: Callable[[], Callable], binary: bool = False, also: Column | None = None) -> Column:
    """A struct column computed from a text column in Arrow batches.

    ``prepare`` runs once per task and returns a function from a list of texts
    (NULL as empty; ``bytes`` if ``binary``) to one tuple per text. With
    ``also`` it gets that column's values as a second list.
    """
    kind = struct_type(schema)

    def run(batches: Iterator) -> Iterator[pa.Array]:
        per_texts = prepare()
        for batch in batches:
            batch, *others = batch if isinstance(batch, tuple) else (batch,)
            out = []
            for lo, hi in slices(batch):
                values = [(b"" if binary else "") if v is None else v for v in python_values(batch[lo:hi])]
                out.extend(per_texts(values, *[o[lo:hi].to_pylist() for o in others]))
            columns = zip(*out) if out else [[] for _ in kind]
            arrays = [pa.array(c, f.type) for c, f in zip(columns, kind)]
            yield pa.StructArray.from_arrays(arrays, fields=list(kind))
            # Workers live on between tasks and would keep the memory of their largest batch.
            pa.default_memory_pool().release_unused()

    takes = Iterator[pa.Array] if also is None else Iterator[tuple[pa.Array, pa.Array]]
    run.__annotations__ = {"batches": takes, "return": Iterator[pa.Array]}
    source = F.col(text) if isinstance(text, str) else text
    columns = [source.cast("binary") if binary else source, *([] if also is None else [also])]
    return F.arrow_udf(run, f"struct<{schema}>")(*columns)


def python_values(batch: pa.Array) -> list:
    """The values of an Arrow array; lists of numbers stay NumPy arrays, since as Python objects they take ten times the memory."""
    if not pa.types.is_list(batch.type):
        return batch.to_pylist()
    bounds = batch.offsets.to_pylist()
    flat = batch.values.to_numpy(zero_copy_only=False)
    return [flat[lo:hi] for lo, hi in zip(bounds, bounds[1:])]


def struct_type(schema: str) -> pa.StructType:
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_type(_parse_datatype_string(f"struct<{schema}>"))


def bound_batches(df: DataFrame) -> None:
    """Let the session send at most ``BATCH_ROWS`` rows to Python at once.

    Spark's default of 10,000 rows suits numbers; as many texts would fill a task's memory.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))


def with_results(df: DataFrame, result: Column, names: Sequence[str]) -> DataFrame:
    """``df`` with the fields of a struct column; an input column of the same name is replaced."""
    bound_batches(df)
    kept = [c for c in df.columns if c.lower() not in {n.lower() for n in names}]
    packed = df.select(*[F.col(f"`{c}`") for c in kept], result.alias("_result"))
    return packed.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"_result.{n}").alias(n) for n in names])


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` word hashes; of the whole sequence if it is shorter, but not empty."""
    width = min(width, len(words))
    out = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for k in range(width):
        out = mix(out + words[k : len(words) - width + 1 + k])
    return out


# Upper-case ASCII letters to lower case, every other ASCII character but letters and digits to a space.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def plain_words(text: bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(PLAIN).split()
