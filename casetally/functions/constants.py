"""Array literal expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable[object], element_type: str = "string") -> Column:
    """Build a typed array literal of any length, avoiding the per-element JVM calls of ``F.lit``."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
