"""Ordered validation rules, each mapping a rejection reason to a condition valid rows must meet."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


def all_rules_pass(rules: Mapping[str, Column]) -> Column:
    """Combine the rules with a plain AND so that simple predicates can be pushed down."""
    return reduce(and_, rules.values())


def first_failure_reason(rules: Mapping[str, Column]) -> Column:
    """Return the reason for the first rule that evaluates to false or null, or null if all pass."""
    return coalesce(
        *[when(~cond.eqNullSafe(True), reason) for reason, cond in rules.items()]
    )
