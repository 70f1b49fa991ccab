"""General-purpose column expressions."""

from __future__ import annotations

import json
import math
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column | str) -> Column:
    """Return false for null, NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(number) < math.inf, F.lit(False))


def is_whole(number: Column) -> Column:
    return number == F.rint(number)


def nan_to_null(number: Column | str) -> Column:
    return F.nanvl(number, F.lit(None).cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from JSON to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
