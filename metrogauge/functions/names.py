"""Cleaning and splitting of place names such as ``Town-Town, ST``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrogauge.functions import ColumnOrName, as_column

_OUTER_WHITESPACE = r"(?U)\A\s+|\s+\z"

# All characters that lowercase to an ASCII letter. Using translate() on these avoids the seconds
# that Spark's lower() spends loading its Unicode tables on each executor.
_UPPERCASE = (
    ascii_uppercase + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
)
_LOWERCASE = ascii_lowercase + "ik"


def clean_name(text: ColumnOrName) -> Column:
    """Remove line feeds, spaces and hyphens, which page layout inserts unpredictably."""
    return F.translate(text, "\n -", "")


def state_suffix(name: ColumnOrName) -> Column:
    """Extract the text after the last comma and trim any whitespace; null if there is no comma."""
    suffix = F.regexp_replace(F.substring_index(name, ",", -1), _OUTER_WHITESPACE, "")
    return F.when(F.contains(name, F.lit(",")), suffix)


def city_part(name: ColumnOrName) -> Column:
    """Extract the text before the last comma, or the whole name if there is no comma."""
    return F.regexp_replace(name, r",[^,]*+\z", "")


def comparable_words(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase ASCII alphanumeric words separated by single spaces."""
    return F.trim(
        F.regexp_replace(F.translate(name, _UPPERCASE, _LOWERCASE), "[^a-z0-9]+", " ")
    )


def normalize_alphanumeric(name: ColumnOrName) -> Column:
    """Lowercase a name and keep only ASCII letters and digits."""
    return F.replace(comparable_words(name), F.lit(" "))


def sorted_words(text: ColumnOrName) -> Column:
    """Sort the space-separated words of a string in ascending order."""
    return F.array_join(F.sort_array(F.split(as_column(text), " ")), " ")
