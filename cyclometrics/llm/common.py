"""Helpers shared by the corpus operators: carrying columns along and reading Arrow text in pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclometrics.sources.storage import new_work_dir

#: Bytes of text that one vectorised step works on; a longer text is a step of its own.
STEP_BYTES = 1_000_000
#: Letters of scripts without spaces between words, as ranges of a regular expression.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"


def column(name: str):
    """The column of exactly this name, dots and all."""
    return F.col(f"`{name.replace('`', '``')}`")


def spaced_letters(text: Column) -> Column:
    """The text with blanks around each letter of scripts that put none between words (Chinese, Japanese, Thai, Lao, Khmer, Burmese)."""
    # The outer range rules out most letters of other scripts with one comparison.
    return F.regexp_replace(text, f"([\\u0E00-\\x{{3FFFF}}&&[{UNSPACED}]])", " $1 ")


def packed(df: DataFrame, keep: list[str] | None = None, **needed: str) -> DataFrame:
    """The needed columns under the operator's own names, and those to keep (all by default) in one struct ``row``.

    With the input columns out of the way in a struct, names that an operator
    uses for its own columns cannot clash with them.
    """
    own = [column(source).alias(name) for name, source in needed.items()]
    return df.select(*own, F.struct(*[column(c) for c in (df.columns if keep is None else keep)]).alias("row"))


def row_and(df: DataFrame, added: str) -> T.StructType:
    """The schema of a packed frame's ``row``, whatever its columns are called, followed by the columns ``added``."""
    return T.StructType([df.schema["row"], *T.StructType.fromDDL(added)])


def unpacked(df: DataFrame, added: list[str]) -> DataFrame:
    """The columns of ``row`` again, then ``added``; a column of ``row`` with an added name is replaced."""
    kept = [F.col("row").getField(c).alias(c) for c in df.schema["row"].dataType.names if c not in added]
    return df.select(*kept, *added)


def text_steps(texts: pa.Array, size: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of a text column as (first row, end row, UTF-8 bytes, row offsets).

    Null texts count as empty. No text is split, so a step holds at most
    ``size`` bytes (``STEP_BYTES`` by default) plus one text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + (size or STEP_BYTES), side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shuffle_width(df: DataFrame) -> int:
    """How many parts the session deals shuffled rows into."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once, compressed, to the shared work folder and read back."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
