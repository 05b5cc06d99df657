"""Embed small Python collections as literals in a query plan."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a list or dict of any size to a single literal of ``data_type``."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def map_lookup(
    key: Column | str, mapping: Mapping[str, object], value_type: str = "int"
) -> Column:
    """Look up ``key`` in ``mapping`` by exact string match, returning null if it is not found."""
    keys = typed_literal(list(mapping), "array<string>")
    values = typed_literal(list(mapping.values()), f"array<{value_type}>")
    return F.try_element_at(F.map_from_arrays(keys, values), key)
