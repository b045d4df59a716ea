"""Text normalization for names, addresses and notes, and SQL literal quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode category "space separator". Tabs and line breaks are not part of it.
SPACE_SEPARATORS = "".join(
    map(chr, [0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing Unicode space separators."""
    return F.btrim(text, F.lit(SPACE_SEPARATORS))


def lower_letters(text: Column) -> Column:
    """Lowercase each character independently, preserving length and ignoring word boundaries.

    Spark's ``lower`` alone turns a dotted capital I into two code points and gives sigma a word-final form.
    """
    for uppercase, lowercase in (("İ", "i"), ("Σ", "σ")):
        text = F.replace(text, F.lit(uppercase), F.lit(lowercase))
    return F.lower(text)


def normalize(text: Column) -> Column:
    """Trim and lowercase emails, names and coded values for comparison."""
    return lower_letters(trim_spaces(text))


def sql_literal(value: str | float) -> str:
    """Format a value as a Spark SQL literal."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return repr(value)
