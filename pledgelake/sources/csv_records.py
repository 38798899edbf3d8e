"""Parse incoming CSV files into records, with per-record error details.

Spark's CSV reader silently skips blank lines, closes unclosed quotes and treats ``""`` as null, so it can't be used
to validate a file. Files that are known to be well-formed are read with ``files.CSV_WITH_HEADER`` instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgelake.operators.columns import coerce_types

# A quote at the start of a field opens a quoted section in which commas and newlines are literal. If unclosed, it
# extends to the end of the file. A quote anywhere else is a literal character, such as an inch mark.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_TEXT = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?!\z)({_FIELD_TEXT}(?:,{_FIELD_TEXT})*+)(?:\r?\n|\z)"
_FIELD = rf"\G,({_FIELD_TEXT})"
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD_TEXT},)*+"{_QUOTED_TEXT}\z'


def _split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. An empty field becomes null unless it was quoted."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, rf'(?s)"({_QUOTED_TEXT})"?(.*)', group)
            for group in (1, 2)
        )
        text = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), text).when(field != "", field)

    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD), 1
    )
    return F.transform(
        F.when(record.contains('"'), quote_aware_fields).otherwise(
            F.split(record, ",")
        ),
        unquote,
    )


def parse_header(content: Column) -> Column:
    """Return the fields of a file's first record, or null if the file is empty."""
    return F.when(content != "", _split_fields(F.regexp_extract(content, _RECORD, 1)))


def parse_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record after the header into a row, mapping fields to ``schema`` by position and keeping file metadata.

    ``record_number`` and ``record`` hold the record's position and raw text. ``misshapen`` flags a wrong field count
    or an unclosed quote. Fields that can't be cast to their type become null and are counted in ``coerced_fields``.
    """
    metadata_columns = [column for column in files.columns if column != "content"]
    exploded_records = F.posexplode(
        F.regexp_extract_all("content", F.lit(_RECORD), 1)
    ).alias("record_number", "record")
    records = files.select(*metadata_columns, exploded_records).filter(
        F.col("record_number") > 0
    )
    has_unclosed_quote = F.col("record").contains('"') & F.col("record").rlike(
        _UNCLOSED_QUOTE
    )
    untyped_records = records.withColumn(
        "_fields", _split_fields(F.col("record"))
    ).select(
        *records.columns,
        ((F.size("_fields") != len(schema)) | has_unclosed_quote).alias("misshapen"),
        *(
            F.get("_fields", index).alias(name)
            for index, name in enumerate(schema.names)
        ),
    )
    return coerce_types(untyped_records, schema)


def is_bad_record() -> Column:
    """Return a predicate matching parsed records that are malformed or have a field that failed to cast."""
    return F.col("misshapen") | (F.col("coerced_fields") > 0)
