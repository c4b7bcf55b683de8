"""Strict parsing and formatting of delimited text in string columns.

Spark's CSV reader tolerates malformed quoting and requires one layout for all files. Uploads vary
in layout and malformed lines must be reported, not repaired, so these functions parse them instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gainsmith.functions.money import AMOUNT_TYPE

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE_END_PATTERN = r"\r?\n"

# Possessive quantifiers prevent backtracking, keeping match time linear in the line length.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_AMOUNT_PATTERN = r"\A-?[0-9]{1,14}(?:[.][0-9]{1,4})?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:[.][0-9]++)?\z"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte order mark, if present."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(text, _LINE_END_PATTERN)


def first_line(text: Column) -> Column:
    """Return the first line of the text, without its line terminator."""
    return F.split(text, _LINE_END_PATTERN, 2)[0]


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    field = f'(?:{_QUOTED_FIELD_PATTERN}|([^"{separator}]*+)){separator}'
    terminated_line = F.concat(line, F.lit(separator))
    # A line cannot contain a line feed, so it is safe to use one as a temporary field delimiter.
    unquoted_line = F.replace(
        F.regexp_replace(terminated_line, field, "\n$1$2"), F.lit('""'), F.lit('"')
    )
    return F.when(~line.contains('"'), F.split(line, separator)).when(
        terminated_line.rlike(rf"\A(?:{field})++\z"),
        F.split(F.substr(unquoted_line, F.lit(2)), "\n"),
    )


def quote_csv_field(text: Column) -> Column:
    """Format a CSV field, quoting it only if it is empty or contains a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'\A\z|[,"\r\n]'), quoted).otherwise(text)


def amount_in(field: Column) -> Column:
    """Parse a field as a plain decimal with up to four decimal places; return null if invalid."""
    return F.when(field.rlike(_AMOUNT_PATTERN), field.try_cast(AMOUNT_TYPE))


def day_in(field: Column) -> Column:
    """Parse a field as a ``yyyy-MM-dd`` date; return null if invalid."""
    return F.when(field.rlike(_DATE_PATTERN), field.try_cast("date"))


def infer_field_type(field: Column) -> Column:
    """Return the name of the narrowest type that fits a field, or null if the field is empty."""
    integer_type = (
        F.when(field.try_cast("int").isNotNull(), "int")
        .when(field.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    return (
        F.when(field.rlike(_INTEGER_PATTERN), integer_type)
        .when(field.rlike(_NUMBER_PATTERN), "double")
        .when(day_in(field).isNotNull(), "date")
        .when(field != "", "string")
    )
