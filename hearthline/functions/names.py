"""Normalization of manually entered names and birth dates for matching."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

UNKNOWN_BIRTH_DATE = date(1900, 1, 1)

_ALIAS_SEPARATOR_PATTERN = r"(?i)\balso known as\b|\baka\b|[/;\r\n]"

# Lowercase Latin letters with diacritics, keyed by the ASCII equivalent used in data entry.
_ACCENTED_LETTERS = {
    "a": "àáâãäåāą",
    "c": "çćč",
    "e": "èéêëēęě",
    "i": "ìíîïī",
    "l": "ł",
    "n": "ñńň",
    "o": "òóôõöøō",
    "r": "ř",
    "s": "śš",
    "u": "ùúûüūů",
    "y": "ýÿ",
    "z": "źżž",
}


def known_birth_date() -> Column:
    """Return the birth date, or null if it is the `UNKNOWN_BIRTH_DATE` placeholder."""
    return nullif("dob", lit(UNKNOWN_BIRTH_DATE))


def lowercase_and_remove_spaces(text: Column) -> Column:
    """Lowercase `text` and remove spaces, with no other normalization."""
    return replace(lower(text), lit(" "))


def surname(name: Column) -> Column:
    """Extract the normalized surname: the part before the comma in "Surname, Given", or else the first word."""
    return _extract_name_part(name, 0)


def given_name(name: Column) -> Column:
    """Extract the normalized given name that follows the surname, excluding quoted nicknames and alias lines."""
    return _extract_name_part(name, 1)


def extract_given_name_aliases(name: Column) -> Column:
    """Extract distinct normalized aliases from quoted nicknames and from any lines after the first."""
    nicknames = regexp_extract_all(name, lit('"([^"]*)"'))
    aliases = split(
        regexp_extract(name, r"(?s)[\r\n](.*)", 1), _ALIAS_SEPARATOR_PATTERN
    )
    given_names = transform(
        concat(nicknames, aliases),
        lambda x: _normalize_letters(substring_index(x, ",", -1)),
    )
    return array_distinct(array_compact(given_names))


def _extract_name_part(name: Column, index: int) -> Column:
    legal_name = trim(regexp_replace(name, r'(?s)"[^"]*"|[\r\n].*', ""))
    parts = when(legal_name.contains(","), split(legal_name, ",", 2)).otherwise(
        split(legal_name, " ", 2)
    )
    return _normalize_letters(get(parts, index))


def _normalize_letters(text: Column) -> Column:
    accented_chars = "".join(_ACCENTED_LETTERS.values())
    ascii_chars = "".join(
        letter * len(variants) for letter, variants in _ACCENTED_LETTERS.items()
    )
    letters = regexp_replace(
        translate(lower(text), accented_chars, ascii_chars), r"\P{L}", ""
    )
    return nullif(letters, lit(""))
