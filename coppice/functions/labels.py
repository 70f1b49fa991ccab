"""Binary label encoding for string target columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_label(target: Column, positive: str, negative: str) -> Column:
    """Encode an exact match of ``positive`` as 1, of ``negative`` as 0, and anything else as null."""
    return F.when(target == positive, 1).when(target == negative, 0)


def positive_indicator(target: Column, positive: str) -> Column:
    """Encode an exact match of ``positive`` as 1 and anything else, including null, as 0."""
    return target.eqNullSafe(positive).cast("int")
