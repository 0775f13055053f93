"""String expressions used by labelling and name matching (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# OCR noise characters deleted from recognised collector strings, in this order.
NOISE_CHARACTERS = "®©_=~}¥-<>§|*¢+)"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (not tabs or NBSP)."""
    return F.trim(c)


def byte_length(c: Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(c)


def char_length(c: Column) -> Column:
    """Length in characters (code points)."""
    return F.char_length(c)


def remove_noise(c: Column, noise: str = NOISE_CHARACTERS) -> Column:
    """Delete every noise character; nothing is put in their place."""
    return F.translate(c, noise, "")


def normalise_name(c: Column) -> Column:
    """Matching form of a name.

    Every character that is not a Unicode letter, digit or ``_`` becomes a
    space (combining accents included), then the string is lower-cased and
    stripped of leading and trailing spaces.  Inner runs of spaces stay.
    """
    return F.trim(F.lower(F.regexp_replace(c, r"[^\p{L}\p{N}_]", " ")))
