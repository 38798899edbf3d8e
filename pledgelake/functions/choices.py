"""Column expressions for ordered rules and small dictionary lookups."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_SQL_TYPES = {str: "string", int: "bigint", float: "double"}


def any_of(predicates: Sequence[Column]) -> Column:
    """Combine the predicates with OR. Return false if there are none."""
    return reduce(or_, predicates) if predicates else F.lit(False)


def first_match(rules: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first matching ``(predicate, value)`` rule, else null or a chained ``.otherwise()``."""
    first, *rest = rules
    return reduce(lambda acc, rule: acc.when(*rule), rest, F.when(*first))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. In a lambda, Spark would evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Iterable, element_type: type) -> Column:
    """Build an array of ``str``, ``int`` or ``float``. One JSON literal plans much faster than a literal per value."""
    return F.from_json(
        F.lit(json.dumps(list(values))), f"array<{_SQL_TYPES[element_type]}>"
    )


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a mapping of strings or numbers. Return null if it is missing."""
    if not mapping:
        return F.lit(None)
    keys, values = (
        constant_array(elements, type(elements[0]))
        for elements in zip(*mapping.items())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), key)
