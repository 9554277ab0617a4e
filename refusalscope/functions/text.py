"""Text rules: order-id format, payment-method spelling, state codes, literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refusalscope.schemas import BRAZIL_STATES, PAYMENT_METHODS

# Patterns end in \z: in Java, $ also matches before a final line break.

# A well-formed order id: lower-case UUID text, 8-4-4-4-12 hex digits.
ORDER_ID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# Accented capitals and small letters that appear in Portuguese text, and the
# plain letters they fold to.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑáàâãäéèêëíìîïóòôõöúùûüçñ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCNaaaaaeeeeiiiiooooouuuucn"

# Literals of numbers as they may appear in a delivery.
DECIMAL_POINT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_order_id(c: Column | str) -> Column:
    """The text is a well-formed order id (lower-case UUID)."""
    return _col(c).rlike(ORDER_ID_PATTERN)


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def fold_accents(c: Column | str) -> Column:
    """The text with Portuguese accented letters replaced by plain ones, combining accents removed."""
    return F.regexp_replace(F.translate(_col(c), ACCENTED, UNACCENTED), r"\p{M}+", "")


def canonical_payment_method(c: Column | str) -> Column:
    """Canonical method for a raw spelling, or NULL when it names none.

    Outer blanks are removed, accents folded, letters upper-cased and inner
    spaces replaced by '_'; the result counts only if it is one of the
    marketplace's three methods.
    """
    folded = F.regexp_replace(F.upper(fold_accents(strip_blanks(c))), " ", "_")
    return F.when(folded.isin(*PAYMENT_METHODS), folded)


def is_state_code(c: Column | str) -> Column:
    """The text is exactly one of the 27 Brazilian state codes."""
    return _col(c).isin(*BRAZIL_STATES)


def parse_double(c: Column | str) -> Column:
    """Double of a decimal-point literal; anything else (``12,50``) is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_POINT_NUMBER), c.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """32-bit integer of an integer literal; ``2.0`` or overflow give NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_LITERAL), c.try_cast("int"))


def normalized_order_id(c: Column | str) -> Column:
    """Order id with outer white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
