"""Expression helpers for quoting column names, building large literals and combining conditions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, inline, lit, struct


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so that Spark does not parse dots in question text as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal ``name``, escaping special characters."""
    return col(quoted(name))


def constant(value: object, data_type: str) -> Column:
    """Build a nested literal of any size from a single JSON string, which the optimizer constant-folds once."""
    return from_json(lit(json.dumps(value)), data_type)


def projection_barrier(*values: Column | str) -> Column:
    """Wrap the named ``values`` in a generator so that their ``select`` is not merged with downstream operators.

    Spark collapses projections and pushes down filters by inlining expressions. An expensive expression is then
    re-evaluated for every condition, and the generated method can exceed the JVM's compilation size limit.
    Neither happens across a generator.
    """
    return inline(array(struct(*values)))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])
