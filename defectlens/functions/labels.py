"""Label expressions: flattening tracker field values and multi-value labels.

A *label* is display text whose missing form is the missing label
(``Unassigned``). Multi-value labels are joined with ``", "`` in the tracker's
order and split again where a report matches single tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _first_non_empty(*parts: Column) -> Column:
    return F.coalesce(*[F.nullif(p, F.lit("")) for p in parts])


def variant_label(v: Column, missing: str = "Unassigned") -> Column:
    """Flatten a tracker field value of any JSON shape to a label.

    * absent or JSON null: the missing label;
    * array: per element, the first non-empty of ``value``, ``name``,
      ``displayName``; elements without one (and non-objects) are skipped; the
      rest are joined with ``", "``; nothing left gives the missing label;
    * object: the first non-empty of ``value``, ``displayName``, ``name``, else
      the missing label;
    * string: kept as it is, even when empty;
    * boolean: ``True`` or ``False``; number: its text, with ``.0`` kept on a
      whole number written with a decimal point.
    """
    as_array = F.try_variant_get(v, "$", "array<variant>")
    element_labels = F.transform(
        as_array,
        lambda e: _first_non_empty(_text(e, "$.value"), _text(e, "$.name"), _text(e, "$.displayName")),
    )
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(missing))
        .when(as_array.isNotNull(),
              F.coalesce(F.nullif(F.array_join(element_labels, ", "), F.lit("")), F.lit(missing)))
        .when(kind.startswith("OBJECT"),
              F.coalesce(_first_non_empty(_text(v, "$.value"), _text(v, "$.displayName"),
                                          _text(v, "$.name")), F.lit(missing)))
        .when(kind == "BOOLEAN",
              F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        # A JSON number written with a decimal point is a decimal even when
        # its value is whole ("2.0"); its text keeps the ".0".
        # Whole numbers beyond 64 bits are decimals as well, and keep their text.
        .when(kind.startswith("DECIMAL(") & kind.endswith(",0)") & F.try_variant_get(v, "$", "bigint").isNotNull(),
              F.concat(_text(v, "$"), F.lit(".0")))
        .otherwise(_text(v, "$"))
    )


def tokens(label: Column, separator: str = ", ") -> Column:
    """The tokens of a multi-value label, split on the exact separator."""
    return F.split(label, "\\Q" + separator + "\\E")


def has_any_token(label: Column, selected: Iterable[str], separator: str = ", ") -> Column:
    """True when a token of ``label`` equals one of ``selected`` exactly."""
    values = [s for s in selected if s is not None]
    if not values:
        return F.lit(True)
    return F.arrays_overlap(tokens(label, separator), F.array(*[F.lit(s) for s in values]))


def fill_missing(col: Column, missing: str = "Unassigned") -> Column:
    """A NULL label becomes the missing label; other text is kept exactly."""
    return F.coalesce(col, F.lit(missing))
