"""Literals for passing model parameters and offsets into a query."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM in one call instead of one per element.

    Generated code references the value rather than inlining it, so iterations that differ only in their
    constants reuse the compiled code.
    """
    return from_json(lit(json.dumps(value)), data_type)
