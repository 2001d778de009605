"""Column expressions for parsing a CSV line into fields.

Spark's CSV reader is lenient about numbers and quotes and supports only one null marker. Quarantining needs
strict validation and a reason for every rejected row, so the rules are implemented here as expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null.
NULL_MARKERS = ("", "NA", "NaN")

INTEGER_PATTERN = "-?[0-9]++"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?"

# Matches a comma and the field after it. Possessive quantifiers keep matching time linear in the line length.
_FIELD_PATTERN = ',((?:[^,"]++|"[^"]*+"?)*+)'


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line has an unclosed quote."""
    return line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Commas inside quotes are not delimiters."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)
