"""Options and validation helpers for standards-compliant JSON parsing in Spark.

By default, Spark's JSON reader accepts single quotes and NaN, and rejects long numbers and deep nesting. It also
ignores trailing content after the first value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_RECORD_COLUMN = "mismatch"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value, and so can be embedded in JSON without injection risk.

    Only a single complete value parses both after an object key and inside an array. In each case the parser must reach
    a trailing sentinel. The sentinel is the input's own hash, so the input can't forge it.
    """
    sentinel = F.sha1(text)

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped_json = F.concat(
            F.lit(f'{{"text":{prefix}'),
            text,
            F.lit(f'{suffix},"mark":"'),
            sentinel,
            F.lit('"}'),
        )
        return F.equal_null(
            F.from_json(wrapped_json, "mark string", STRICT_JSON_OPTIONS)["mark"],
            sentinel,
        )

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def has_object_array_at(text: Column, *path: str) -> Column:
    """Check whether well-formed JSON has an array of objects at ``path``. Duplicate keys resolve to the last occurrence.

    Parsing with a typed schema can't detect this: it skips a value of the wrong type and keeps the key's earlier value.
    """
    # Empty all strings except keys, so a string value can't be mistaken for an object when read as text.
    text = F.regexp_replace(
        text, rf'("{_STRING_CONTENT}"\s*+:)|("){_STRING_CONTENT}(")', "$1$2$3"
    )
    for key in path:
        text = F.from_json(text, f"`{key}` string", STRICT_JSON_OPTIONS)[key]
    elements = F.from_json(text, "array<string>", STRICT_JSON_OPTIONS)
    return F.equal_null(
        F.forall(elements, lambda element: element.startswith("{")), F.lit(True)
    )
