"""Column expressions for decoding and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WILDCARD = "<*>"
# Matches an entire space- or tab-delimited token containing an ASCII digit.
NUMBER_PATTERN = r"(?<![^ \t])[^ \t0-9]*[0-9][^ \t]*"


def utf8_text(raw: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with one U+FFFD. Does not trim or normalize."""
    return F.expr(f"make_valid_utf8(string({raw}))")


def byte_length(raw: str) -> Column:
    """Return the length in bytes, or 0 for null."""
    return F.expr(f"coalesce(octet_length({raw}), 0L)")


def space_separated(text: str) -> Column:
    """Split text on single spaces.

    Leading and interior empty tokens are kept and trailing ones are dropped. An empty string yields one
    empty token; a string of only spaces yields null.
    """
    return F.expr(
        f"CASE WHEN rtrim({text}) <> '' OR {text} = '' THEN split(rtrim({text}), ' ') END"
    )


def split_on_blanks(text: str) -> Column:
    """Split text on spaces and tabs, dropping empty tokens."""
    return F.expr(rf"array_remove(split(replace({text}, '\t', ' '), ' '), '')")


def mask_numbers(text: str) -> Column:
    """Replace tokens containing a digit with the wildcard, and join the non-empty tokens with single spaces."""
    return F.array_join(
        split_on_blanks(f"regexp_replace({text}, r'{NUMBER_PATTERN}', '{WILDCARD}')"),
        " ",
    )
