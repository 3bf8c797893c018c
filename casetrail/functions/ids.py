"""Identifier rules: canonical national IDs and business keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts in which a nine-digit national ID arrives (9 stands for a digit), after
# trimming and upper-casing: 999999999, ID-99999-9999, 999-999-999, 9999 99999,
# NID999999999.  \z anchors at the true end (Java's $ would also match before a
# final newline).
NATIONAL_ID_LAYOUTS = r"^(\d{9}|ID-\d{5}-\d{4}|\d{3}-\d{3}-\d{3}|\d{4} \d{5}|NID\d{9})\z"


def canonical_id(c: Column) -> Column:
    """The nine digits of a national ID in any accepted layout, else NULL."""
    u = F.upper(F.trim(c))
    return F.when(u.rlike(NATIONAL_ID_LAYOUTS), F.regexp_replace(u, r"[^0-9]", ""))


def business_key_pattern(prefix: str) -> str:
    """Business keys are a prefix, a dash and 32 upper-case hexadecimal digits."""
    return rf"^{prefix}-[0-9A-F]{{32}}\z"


def is_business_key(c: Column, prefix: str) -> Column:
    return F.coalesce(c.rlike(business_key_pattern(prefix)), F.lit(False))
