"""Helpers for applying Python functions to text columns in Arrow batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# The same whitespace characters that ``bytes.split()`` splits on.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def apply_text_udf(
    name: str,
    function: Callable,
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply ``function(text, *extra_cols)`` as an Arrow UDF, shown in query plans as ``name``.

    The function receives the text as UTF-8 bytes; null text is passed as empty bytes.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array([function(*row) for row in rows], arrow_type)

    evaluate.__name__ = name
    encoded = F.coalesce(text, F.lit("")).cast("binary")
    return F.arrow_udf(evaluate, data_type)(encoded, *extra_cols)


def to_padded_lowercase_chars(text: bytes) -> np.ndarray:
    """Return the lower-cased text as a character array, padded with a space at each end."""
    padded = f" {text.decode(errors='replace').lower()} "
    return np.frombuffer(padded.encode("utf-32-le"), "<U1")


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively, so that similar inputs give unrelated outputs."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed
