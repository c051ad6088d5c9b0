"""Small shared building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df`` as literals.

    The aggregate is computed first (one small row reaches the driver), so the
    plan of ``df`` gets constants instead of a join with the aggregate.
    """
    row = one_row.first()
    values = row.asDict() if row is not None else {f.name: None for f in one_row.schema.fields}
    return df.withColumns({f.name: _literal(values[f.name], f.dataType)
                           for f in one_row.schema.fields})


def _literal(value, dtype):
    """A typed literal, maps and arrays included."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.MapType):
        parts = []
        for k, v in value.items():
            parts += [F.lit(k).cast(dtype.keyType), _literal(v, dtype.valueType)]
        return F.create_map(*parts).cast(dtype) if parts else F.create_map().cast(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.array(*[_literal(v, dtype.elementType) for v in value]).cast(dtype)
    return F.lit(value).cast(dtype)


def completed(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'completed'."""
    return orders.where(F.col("status") == "completed")
