"""Parse and normalise free text entered by users and apps."""

import operator
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)


def is_blank(text: Column) -> Column:
    """Check for null, empty or space-only text. Tabs and non-breaking spaces count as content."""
    return text.isNull() | (trim(text) == "")


def default_if_blank(text: Column, default: str) -> Column:
    return when(is_blank(text), default).otherwise(text)


def normalise_label(text: Column) -> Column:
    """Collapse whitespace, trim and title-case a label. Return null if it is blank."""
    return nullif(initcap(trim(regexp_replace(text, r"[\s\p{Z}]+", " "))), lit(""))


def contains_any_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword, ignoring case; null for null input.

    Keywords must be lowercase.
    """
    lowercase_text = lower(text)
    return reduce(
        operator.or_, (lowercase_text.contains(keyword) for keyword in keywords)
    )


def label_by_keyword(text: Column, labels: Mapping[str, str]) -> Column:
    """Return the label of the first matching keyword in ``labels``, or null if none matches."""
    return coalesce(
        *(
            when(contains_any_keyword(text, [keyword]), labels[keyword])
            for keyword in labels
        )
    )


def comma_separated_part(text: Column, index: int) -> Column:
    """Return the untrimmed field at a zero-based index, or null if the index is out of range."""
    return get(split(text, ","), index)


def parse_whole_number(text: Column) -> Column:
    """Parse one to nine ASCII digits, optionally space-padded, as a long; otherwise return null."""
    return when(text.rlike(r"\A *[0-9]{1,9} *\z"), text.try_cast("long"))


@cache
def _build_accent_map() -> dict[str, str]:
    """Map characters to their ASCII base letters using canonical decomposition (NFD)."""
    characters = (chr(code) for code in range(0x80, 0xD800))
    bases = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    return {
        letter: base
        for letter, base in bases.items()
        if base.isascii() and base.isalpha()
    }


def strip_accents(text: Column) -> Column:
    """Remove accents from Latin letters, whether precomposed or written as combining marks."""
    accent_map = _build_accent_map()
    without_marks = regexp_replace(text, r"\p{M}", "")
    return translate(without_marks, "".join(accent_map), "".join(accent_map.values()))
