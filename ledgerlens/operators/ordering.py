"""Sort specifications usable both in windows and in min/max aggregates.

A window needs a sort expression; finding the first row of a group with
an aggregate (which combines map-side and so copes with very large groups)
needs a value whose natural ascending order is the wanted order. ``Sort``
produces both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Sort:
    """One sort key: a column (name or expression), its direction and where NULLs go."""

    key: str | Column
    descending: bool = False
    nulls_first: bool = True

    @property
    def expr(self) -> Column:
        return as_column(self.key)

    def window_expr(self) -> Column:
        if self.descending:
            return self.expr.desc_nulls_first() if self.nulls_first else self.expr.desc_nulls_last()
        return self.expr.asc_nulls_first() if self.nulls_first else self.expr.asc_nulls_last()

    def ascending_fields(self, dtype: T.DataType) -> list[Column]:
        """Columns whose ascending (NULL-free) order equals this sort."""
        flag = self.expr.isNotNull() if self.nulls_first else self.expr.isNull()
        value = self.expr
        if self.descending:
            if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
                value = -F.unix_micros(self.expr.cast("timestamp"))
            elif isinstance(dtype, T.DateType):
                value = -F.unix_date(self.expr)
            elif isinstance(dtype, T.BooleanType):
                value = ~self.expr
            elif isinstance(dtype, T.NumericType):
                value = -self.expr
            else:
                raise TypeError(f"descending order on {dtype.simpleString()} is not supported")
        return [flag, value]


def asc(c: str | Column, nulls_first: bool = True) -> Sort:
    return Sort(c, False, nulls_first)


def desc(c: str | Column, nulls_last: bool = True) -> Sort:
    return Sort(c, True, not nulls_last)


def window_order(order: Sequence[Sort]) -> list[Column]:
    return [s.window_expr() for s in order]


def ordering_struct(df: DataFrame, order: Sequence[Sort]) -> Column:
    """A struct that sorts ascending exactly as ``order`` sorts ``df`` rows."""
    types = df.select(*[s.expr for s in order]).schema.fields
    fields: list[Column] = []
    for i, (s, f) in enumerate(zip(order, types)):
        flag, value = s.ascending_fields(f.dataType)
        fields += [flag.alias(f"n{i}"), value.alias(f"v{i}")]
    return F.struct(*fields)
