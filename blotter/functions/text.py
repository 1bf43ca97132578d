"""Text normalisation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    when,
)

# Unicode whitespace plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Values treated as null after stripping and title-casing, in addition to the empty string.
NULL_PLACEHOLDERS = ("(Null)", "Unknown", "U", "None", "Na", "N/A")

_WORD_BREAK = r"[^ A-Za-z\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}]++"

# Fast path for most values: ``initcap`` is enough when there is no padding and letters follow only letters or spaces.
_PLAIN_WORDS = r"^(?! )[A-Za-z ]*+[-.0-9]*+(?<! )\z"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` alone would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalise each run of cased letters: ``o'var 1st AVE`` becomes ``O'Var 1St Ave``.

    ``initcap`` only splits words on spaces, so a temporary marker (``_`` plus a space) is added after all other
    word breaks. Underscores in the input are word breaks too, so they can never be mistaken for a marker.
    """
    marked_text = regexp_replace(text, _WORD_BREAK, "$0_ ")
    return replace(initcap(marked_text), lit("_ "), lit(""))


def tidy(raw: Column) -> Column:
    """Normalise text by stripping and title-casing it, so case and padding variants compare equal."""
    return when(raw.rlike(_PLAIN_WORDS), initcap(raw)).otherwise(title_case(strip(raw)))


def tidy_or_null(raw: Column) -> Column:
    """Normalise text, replacing empty strings and null placeholders with null."""
    normalised = tidy(raw)
    # Using ``normalised`` twice in one condition triggers subexpression elimination, so it is computed once in its
    # own generated method. Inlining it for every field exceeds the JIT method size limit and makes cleaning much slower.
    return when((normalised != "") & ~normalised.isin(*NULL_PLACEHOLDERS), normalised)


def is_placeholder(raw: Column) -> Column:
    """Return whether text is blank or a null placeholder, ignoring case and padding; null for null input."""
    return lower(strip(raw)).isin("", *map(str.lower, NULL_PLACEHOLDERS))


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``; leave others unchanged."""
    return coalesce(
        *[when(text == old, new) for old, new in replacements.items()], text
    )
