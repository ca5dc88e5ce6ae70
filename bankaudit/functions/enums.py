"""Validate, enforce and normalize the values of enum columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankaudit.functions.logic import is_true
from bankaudit.schema import Field, Table


def is_allowed(value: Column, field: Field) -> Column:
    """Return whether the value exactly matches one of the field's allowed values. Null returns false."""
    return is_true(value.isin(*field.allowed))


def enum_error_message(value: Column, table: Table, field: Field) -> Column:
    """Return an error message naming the field and its invalid value, or null if the value is allowed."""
    message = F.concat(
        F.lit(f"Invalid {table.name}.{field.name}: "),
        F.coalesce(value, F.lit("None")),
        F.lit(f". Must be one of {list(field.allowed)}"),
    )
    return F.when(~is_allowed(value, field), message)


def enforce_enum(table: Table, field: Field) -> Column:
    """Return the field's column with a check that fails the job on an invalid value.

    Spark prunes unused columns, so the check only runs if its result is written.
    """
    value = F.col(field.name)
    return F.when(is_allowed(value, field), value).otherwise(
        F.raise_error(enum_error_message(value, table, field))
    )


def normalize_enum_value(value: Column, field: Field) -> Column:
    """Return the matching allowed value, ignoring ASCII case and surrounding spaces, or null if none matches."""
    normalized = F.translate(F.trim(value), ascii_uppercase, ascii_lowercase)
    lookup = F.create_map(
        *(
            F.lit(text)
            for allowed in field.allowed
            for text in (allowed.lower(), allowed)
        )
    )
    return F.try_element_at(lookup, normalized)
