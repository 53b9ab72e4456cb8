"""Text keys and tidying rules shared by the reports."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from attendlens.schema import KNOWN_STATUSES


# White-space characters stripped from both ends of names (space, tab, line breaks).
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_spaces(text: Column) -> Column:
    """Drop white space at both ends (spaces, tabs, line breaks)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def squash_spaces(text: Column) -> Column:
    """Trim and turn every run of inner white space into one space."""
    return F.regexp_replace(strip_spaces(text), r"\s+", " ")


def blank_to_null(text: Column) -> Column:
    """NULL for NULL or empty text, the text otherwise."""
    return F.when(text != "", text)


def person_key(recipient: Column) -> Column:
    """Person identity used across reports: trimmed, inner white space squashed, lower case.

    NULL for a missing or blank name.
    """
    return blank_to_null(F.lower(squash_spaces(recipient)))


def letter_key(letter_number: Column) -> Column:
    """Letter identity: the letter number trimmed; NULL when missing or blank."""
    return blank_to_null(strip_spaces(letter_number))


def team_key(team: Column) -> Column:
    """Team spelling key: trimmed, inner white space squashed, lower case."""
    return F.lower(squash_spaces(team))


def tidy_status(status: Column) -> Column:
    """Status trimmed, inner white space squashed, upper case; NULL stays NULL."""
    return F.upper(squash_spaces(status))


def is_known_status(status: Column) -> Column:
    """True when the status is exactly one of the three known values (never NULL)."""
    return F.coalesce(status.isin(KNOWN_STATUSES), F.lit(False))


def normalise_column_name(name: Column) -> Column:
    """Column name of a cell edit: trimmed, lower case, each space an underscore."""
    return F.translate(F.lower(F.trim(name)), " ", "_")


def _latin_fold_table() -> tuple[str, str]:
    """Accented Latin letters and their base ASCII letter, derived from Unicode decomposition."""
    source, target = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            source.append(ch)
            target.append(base)
    return "".join(source), "".join(target)


_FOLD_FROM, _FOLD_TO = _latin_fold_table()


def fold_accents(text: Column) -> Column:
    """Replace accented Latin letters (é, Ñ, ş, ế, ...) with their base ASCII letter, also where
    the accents are separate combining marks."""
    return F.translate(F.regexp_replace(text, r"[\u0300-\u036F]+", ""), _FOLD_FROM, _FOLD_TO)


def simple_lower(text: Column) -> Column:
    """Lower case character by character: Σ is always σ, and İ is a plain i."""
    return F.lower(F.translate(text, "Σİ", "σi"))


def snake_case(label: Column) -> Column:
    """Clean a header label into a snake-case name.

    Accents are folded, a lower-case letter or digit followed by an upper-case letter gets an
    underscore between them, everything is lower-cased, each run of other characters becomes
    one underscore, and underscores at the ends go.  An empty result becomes ``x`` and a
    result starting with a digit gets the prefix ``x``.
    """
    folded = fold_accents(label)
    split_camel = F.regexp_replace(folded, r"([a-z0-9])([A-Z])", "$1_$2")
    lowered = F.lower(split_camel)
    underscored = F.regexp_replace(lowered, r"[^a-z0-9]+", "_")
    stripped = F.regexp_replace(underscored, r"^_+|_+$", "")
    return (
        F.when(stripped == "", F.lit("x"))
        .when(stripped.rlike(r"^[0-9]"), F.concat(F.lit("x"), stripped))
        .otherwise(stripped)
    )
