"""Running numpy code over a column of texts, a block of whole texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dealwake.llm.arrays import lengths_to_offsets, find_true_runs, hash_spans

# Arrays made from this much text stay in the processor's cache.
BLOCK_BYTES = 1 << 20

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * BLOCK_BYTES

# After how many rows, at the least and at the most, the Parquet writer looks whether its page is full.
_PARQUET_PAGE_CHECK_SETTINGS = {
    "parquet.page.size.row.check.min": 10,
    "parquet.page.size.row.check.max": 100,
}

# The last code point of Unicode's basic plane. Those beyond it, such as emoji, count as letters.
_MAX_BMP_CODE_POINT = 0xFFFF


def use_small_batches(spark: SparkSession) -> None:
    """Have the session pass long rows to Python and to Parquet a few at a time, unless it has limits of its own.

    A task holds each Arrow batch and each Parquet page several times over outside the JVM's heap. By default a
    batch may reach 64 MB, and a page that begins with short rows takes up to 10,000 long ones unmeasured.
    """
    for setting, value in {
        ARROW_BATCH_SETTING: ARROW_BATCH_BYTES,
        **_PARQUET_PAGE_CHECK_SETTINGS,
    }.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def text_bytes() -> Column:
    """The column ``text`` in UTF-8. A null text is empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def decode_utf8(text: bytes) -> str:
    """Bytes that are not valid UTF-8 become replacement characters."""
    return text.decode(errors="replace")


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``block_bytes``. No text is cut."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    firsts = np.flatnonzero(np.diff(starts // block_bytes, prepend=-1))
    for first, end in pairwise([*firsts, len(texts)]):
        yield texts[first:end].to_pylist()


def map_texts(
    apply: Callable[[list[bytes]], Sequence],
    returns: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """A column of the SQL type ``returns``, from a function that gives one value for each text of a block."""
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def over_blocks(texts: pa.Array) -> pa.Array:
        values = [
            pa.array(apply(block), arrow_kind) for block in blocks(texts, block_bytes)
        ]
        return pa.concat_arrays([pa.array([], arrow_kind), *values])

    over_blocks.__name__ = apply.__name__
    return F.arrow_udf(over_blocks, kind)(text_bytes())


def build_case_folding_table(also: str = "") -> np.ndarray:
    """A byte for each code point: zero between words, and equal for letters that differ only in case.

    Words consist of letters, digits and the characters in ``also``.
    """
    characters = map(chr, range(_MAX_BMP_CODE_POINT))
    folded = [
        ord(char.lower()[0]) % 255 + 1 if char.isalnum() or char in also else 0
        for char in characters
    ]
    return np.array([*folded, 255], np.uint8)


class Words:
    """The words of a block of texts, as spans of one array of bytes in which the texts lie end to end.

    The words of text ``i`` are those from ``bounds[i]`` up to ``bounds[i + 1]``, and it begins at ``origins[i]``.
    """

    def __init__(
        self, data: np.ndarray, in_word: np.ndarray, text_lengths: list[int]
    ) -> None:
        self.data = data
        self.starts, self.ends = find_true_runs(in_word)
        self.origins = lengths_to_offsets([length + 1 for length in text_lengths])
        self.bounds = np.searchsorted(self.starts, self.origins)

    @classmethod
    def between_spaces(cls, texts: list[bytes]) -> Words:
        """What ASCII white space separates, with A to Z lower-cased. Positions count bytes."""
        data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
        return cls(
            data,
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)),
            list(map(len, texts)),
        )

    @classmethod
    def folded(cls, texts: list[str], table: np.ndarray) -> Words:
        """The words under a :func:`folding_table`. Positions count code points."""
        points = np.frombuffer(" ".join(texts).encode("utf-32-le"), "<u4")
        data = table.take(points, mode="clip")
        return cls(data, data != 0, list(map(len, texts)))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def neighbours(self, values: np.ndarray, step: int) -> np.ndarray:
        """For each word, the value of the word ``step`` places on in its text; zero if there is none."""
        moved = np.roll(values, -step)
        beyond = (
            self.bounds[:, None]
            + (np.arange(-step, 0) if step > 0 else np.arange(-step))
        ).ravel()
        moved[beyond[(beyond >= 0) & (beyond < len(values))]] = 0
        return moved
