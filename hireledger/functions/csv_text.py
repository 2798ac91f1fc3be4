"""Parse a column of CSV text into lines, fields and typed values.

Spark's CSV reader requires one schema for all files, and `from_csv` one for all rows. These
expressions handle uploads where each file has its own header. Records are single-line and
comma-delimited. Fields may be double-quoted, with embedded quotes escaped by doubling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from hireledger.functions.values import as_column, is_floating_point, is_text

_FIRST_LINE = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_FIELD_AFTER_COMMA = r',"?((?<=")(?:[^"]++|"")*+|[^,]*+)'

INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?[0-9]+\.[0-9]+\z"
_NUMBER = r"\A(?:[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN)\z"


def lines(content: Column | str) -> Column:
    """Split text on LF or CRLF, dropping empty lines."""
    return F.array_remove(
        F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into fields and strip enclosing quotes. Use `field_text` to unescape embedded quotes."""
    line = as_column(line)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def field_text(raw_field: Column) -> Column:
    return F.replace(raw_field, F.lit('""'), F.lit('"'))


def parse_header(content: Column | str) -> Column:
    """Parse the column names from the first non-empty line."""
    return F.transform(
        split_raw_fields(F.regexp_extract(content, _FIRST_LINE, 1)), field_text
    )


def cast_field(raw_field: Column, field: StructField) -> Column:
    """Cast a raw field to its schema type. Empty fields and malformed or out-of-range numbers become null."""
    if is_text(field):
        return F.when(raw_field != "", field_text(raw_field))
    pattern = _NUMBER if is_floating_point(field) else INTEGER
    return F.when(raw_field.rlike(pattern), raw_field.try_cast(field.dataType))
