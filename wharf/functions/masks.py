"""Masking policies as Column functions.

A policy reveals the stored value only when the session role is exactly one of
the allowed roles. Roles inherited through the role graph do not count: a role
that inherits an allowed role still sees masked values. The role is a Python
value, so the decision is made while the plan is built and the plan carries
either the column or the mask expression, never a per-row role test.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Roles that see unmasked personal data.
UNMASKED_ROLES = ("HR_ADMIN", "PRODUCT_MANAGER")

# Replacement texts: eight asterisks for masked identifiers, nine for the redacted view.
MASKED_TEXT = "********"
REDACTED_SSN = "*********"


def sees_values(role: str, allowed: Iterable[str] = UNMASKED_ROLES) -> bool:
    return role in tuple(allowed)


def mask_email(col: Column, role: str, allowed: Iterable[str] = UNMASKED_ROLES) -> Column:
    """Replace everything up to the last ``@`` with ``*****@``.

    At least one character must precede the ``@``; text without one, or that
    starts with its only ``@``, passes through. NULL stays NULL.
    """
    if sees_values(role, allowed):
        return col
    return F.regexp_replace(col, r"(?s)^.+@", "*****@")


def mask_constant(col: Column, role: str, allowed: Iterable[str] = UNMASKED_ROLES) -> Column:
    """Replace the value, NULL included, with eight asterisks."""
    return col if sees_values(role, allowed) else F.lit(MASKED_TEXT)


def mask_number(col: Column, role: str, data_type: DataType, allowed: Iterable[str] = UNMASKED_ROLES) -> Column:
    """Replace the value, NULL included, with 0 of the column's own type."""
    return col if sees_values(role, allowed) else F.lit(0).cast(data_type)
