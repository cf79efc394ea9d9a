"""String expressions for whitespace trimming, null placeholders, strict number parsing and CSV quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# String representations of missing values.
PLACEHOLDERS = ("nan", "None", "")

DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and other special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_placeholder(stripped: Column) -> Column:
    """Replace missing-value placeholders with null. The input must already be stripped."""
    return when(~stripped.isin(*PLACEHOLDERS), stripped)


def all_missing(texts: Column) -> Column:
    """Check whether every string in an array is null or, after stripping, a placeholder."""
    missing_pattern = f"[{WHITE_SPACE}]*+(?:{'|'.join(PLACEHOLDERS)})[{WHITE_SPACE}]*+"
    # Only the join separators may remain after removing placeholders. Even an extra comma counts as data.
    remainder = regexp_replace(
        array_join(texts, ",", ""), rf"(?<![^,]){missing_pattern}(?![^,])", ""
    )
    return length(remainder) < greatest(size(texts), lit(1))


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal string as a double, or null if invalid. A plain cast would also accept '80d' and 'inf'."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_csv_line(fields: Column) -> Column:
    """Format an array of strings as one CSV record. Nulls become empty fields, and quotes are added where needed."""

    def escape_field(text: Column) -> Column:
        quoted_text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[",\r\n]'), quoted_text).otherwise(text)

    return array_join(transform(fields, escape_field), ",", "")
