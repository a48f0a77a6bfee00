"""Parse and sum monetary amounts as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tillbook.functions.text import trimmed
from tillbook.schema import AMOUNT_TYPE, TOTAL_TYPE

_NUMBER_PATTERN = (
    r"(?U)\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
# Fast path: nearly all numbers match this pattern and need neither trimming nor a range check.
_PLAIN_NUMBER_PATTERN = r"\A-?+[0-9]{1,15}+(?:\.[0-9]{0,15}+)?+\z"


def is_number(text: Column) -> Column:
    """Return true for numeric text such as ``+7`` or ``1.2e3``, and false for ``1,234``, ``$5`` or ``(S)``."""
    return text.isNotNull() & text.rlike(_NUMBER_PATTERN)


def amount(text: Column) -> Column:
    """Parse text to two decimal places, rounding half away from zero. Return null if non-numeric or out of range."""
    trimmed_text = trimmed(text)
    # Check the magnitude as a double first, because extreme exponents stall the decimal parser.
    magnitude = F.abs(trimmed_text.try_cast("double"))
    in_range_text = when(magnitude < 1e-3, "0").when(magnitude <= 1e16, trimmed_text)
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .when(is_number(text), in_range_text)
        .try_cast(AMOUNT_TYPE)
    )


def is_oversized(text: Column, its_amount: Column | None = None) -> Column:
    """Return true if the number overflows 16 integer digits. Pass the parsed ``its_amount`` to avoid reparsing."""
    is_amount_null = (amount(text) if its_amount is None else its_amount).isNull()
    return when(is_amount_null, is_number(text)).otherwise(False)


def total(amounts: Column | str) -> Column:
    """Aggregate amounts or subtotals into an exact sum, or null if there are no non-null values."""
    return F.sum(amounts).cast(TOTAL_TYPE)
