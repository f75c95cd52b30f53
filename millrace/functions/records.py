"""Zero-value defaults. Payload records contain no nulls: missing values default to "", 0 or an empty array."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType


def zero_value(data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.struct(
            *[zero_value(field.dataType).alias(field.name) for field in data_type]
        )
    if isinstance(data_type, ArrayType):
        return F.array().cast(data_type)
    return F.lit("") if isinstance(data_type, StringType) else F.lit(0).cast(data_type)


def fill_nulls_with_zero_values(value: Column, data_type: DataType) -> Column:
    """Recursively replace every null in ``value`` with the zero value of its type."""
    if isinstance(data_type, StructType):
        return F.struct(
            *[
                fill_nulls_with_zero_values(value[field.name], field.dataType).alias(
                    field.name
                )
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        value = F.transform(
            value,
            lambda element: fill_nulls_with_zero_values(element, data_type.elementType),
        )
    return F.coalesce(value, zero_value(data_type))
