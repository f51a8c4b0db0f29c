"""Strict parsers for the fields of an exported line. Invalid values yield null and never raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one field and its trailing comma. Group 2 is the field without any enclosing quotes.
_FIELD_PATTERN = r'("?)((?<=")(?:[^"]++|"")*+|[^,]*+)\1,'
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields.

    ``from_csv`` pads or truncates a line to fit its schema, but the actual field count is needed
    to distinguish data rows from title lines and truncated lines.
    """
    unquoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 2
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))


def read_text(field: Column) -> Column:
    """Return the untrimmed text with doubled quotes unescaped, or null if it is empty."""
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))


def read_integer(field: Column) -> Column:
    """Parse a plain number as a long, truncating any fractional part."""
    return F.when(
        field.rlike(_NUMBER_PATTERN), F.substring_index(field, ".", 1).try_cast("long")
    )


def read_decimal(field: Column) -> Column:
    """Parse a plain number to six decimal places, rounding half away from zero."""
    return F.when(field.rlike(_NUMBER_PATTERN), field.try_cast("decimal(18,6)"))


def read_date(field: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(field.rlike(_DATE_PATTERN), field.try_cast("date"))


def micros_to_units(micros: Column) -> Column:
    """Convert micros (millionths) to an exact decimal amount in currency units."""
    return (micros * F.expr("0.000001BD")).try_cast("decimal(18,6)")
