"""Complex-type literals for query plans."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build a single literal from a collection; ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
