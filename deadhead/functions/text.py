"""City label formatting, and text normalization that mimics a case-insensitive database collation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that dispatchers enter for an unknown trailer or site.
UNKNOWN = "UNKNOWN"


def format_city_label(
    name: Column | str = "cty_name", state: Column | str = "cty_state"
) -> Column:
    """Return ``name, state`` untrimmed, or null if either part is null. The audit compares cities by this label."""
    return F.concat(name, F.lit(", "), state)


def loosely(text: Column | str) -> Column:
    """Lowercase ``text`` and strip trailing spaces."""
    return F.rtrim(F.lower(text))
