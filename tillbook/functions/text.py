"""Column functions for cleaning text and normalising it for comparison."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    floor,
    initcap,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_replace,
    rtrim,
    split,
    substring,
    transform,
    translate,
    upper,
    when,
)

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace. Excludes four ASCII separator controls that Python treats as whitespace but Unicode does not.
_WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)

_DECOMPOSABLE_CODE_POINTS = range(0xC0, 0x30000)
_HANGUL_SYLLABLE = "[\uac00-\ud7a3]"
_FIRST_SYLLABLE = 0xAC00
_LEADING_JAMO = "".join(map(chr, range(0x1100, 0x1113)))
_VOWEL_JAMO = "".join(map(chr, range(0x1161, 0x1176)))
# The combining mark is a placeholder for syllables with no trailing consonant and is stripped later.
_TRAILING_JAMO = "\u0300" + "".join(map(chr, range(0x11A8, 0x11C3)))


def trimmed(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace, not just spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def is_missing(text: Column) -> Column:
    """Return true if the text is null or matches one of ``MISSING_TOKENS`` without trimming."""
    return text.isNull() | text.isin(*MISSING_TOKENS)


def null_if_missing(text: Column) -> Column:
    """Replace ``MISSING_TOKENS`` with null, leaving other values unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)


def has_content(text: Column) -> Column:
    """Return true if the text is neither missing nor whitespace-only."""
    return ~is_missing(text) & (ltrim(text, lit(_WHITE_SPACE)) != "")


def non_blank(text: Column) -> Column:
    """Return the trimmed text, or null if it is missing or whitespace-only."""
    return when(has_content(text), trimmed(text))


def title_case(text: Column) -> Column:
    """Uppercase the first letter in each run of letters and lowercase the rest."""
    return array_join(
        transform(split(text, r"(?<!\p{L})(?=\p{L})"), lambda word: initcap(word)), ""
    )


def marker_form(text: Column) -> Column:
    """Normalise a section marker for comparison: uppercase, whitespace removed, and empty if missing."""
    return when(is_missing(text), "").otherwise(
        upper(regexp_replace(text, r"(?U)\s+", ""))
    )


def parse_cell_code(text: Column, is_numeric: Column) -> Column:
    """Parse a business code from a sheet cell. ``631.0`` becomes ``631`` only if the cell is numeric."""
    code = non_blank(text)
    is_integer = is_numeric & (code.try_cast("double") % 1 == 0)
    return coalesce(
        when(is_integer, code.try_cast("decimal(38,0)").cast("string")), code
    )


def folded(text: Column) -> Column:
    """Normalise text to match a case- and accent-insensitive database collation.

    Applies canonical decomposition (NFD), removes combining marks, lowercases and strips trailing spaces.
    Spark has no Unicode normalisation, so the mapping is derived from Python's character database.
    """
    base_letters = translate(text, *_build_base_letter_mapping())
    decomposed = when(
        text.rlike(_HANGUL_SYLLABLE), _decompose_hangul(base_letters)
    ).otherwise(base_letters)
    is_ascii = octet_length(text) == length(text)
    return rtrim(
        lower(when(is_ascii, text).otherwise(regexp_replace(decomposed, r"\p{M}", "")))
    )


@cache
def _build_base_letter_mapping() -> tuple[str, str]:
    """Build the ``translate`` arguments for characters that decompose into one base character plus any marks."""
    base_by_char = {}
    for char in map(chr, _DECOMPOSABLE_CODE_POINTS):
        if unicodedata.decomposition(char):
            decomposed = unicodedata.normalize("NFD", char)
            base = "".join(
                c for c in decomposed if not unicodedata.category(c).startswith("M")
            )
            if len(base) == 1 and base != char:
                base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul(text: Column) -> Column:
    """Decompose Hangul syllables into jamo arithmetically. No other characters decompose into multiple letters."""

    def decompose_syllable(char: Column) -> Column:
        syllable_index = F.ascii(char) - _FIRST_SYLLABLE
        lead = floor(syllable_index / (len(_VOWEL_JAMO) * len(_TRAILING_JAMO)))
        vowel = floor(syllable_index / len(_TRAILING_JAMO)) % len(_VOWEL_JAMO)
        lookups = (
            (_LEADING_JAMO, lead),
            (_VOWEL_JAMO, vowel),
            (_TRAILING_JAMO, syllable_index % len(_TRAILING_JAMO)),
        )
        jamo = [
            substring(lit(alphabet), (index + 1).cast("int"), 1)
            for alphabet, index in lookups
        ]
        return when(char.rlike(_HANGUL_SYLLABLE), concat(*jamo)).otherwise(char)

    return array_join(transform(split(text, ""), decompose_syllable), "")
