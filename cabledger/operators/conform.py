"""Conform a source file to a target table's schema.

Suppliers change column names and types from month to month but keep the column order, so
columns are matched by position and converted individually. A value that is present but cannot
be converted to the target type is *unreadable*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    nullif,
    raise_error,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType

from cabledger.functions.conversion import is_safe_cast, convert, is_present_sql

BAD_COLUMNS = "bad_columns"
RAW_RECORD = "as_delivered"


class ColumnCountError(ValueError):
    """Raised when a file's column count differs from the target table's."""


def rename_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename columns by position to match the schema, without converting their values."""
    if len(df.columns) != len(schema):
        raise ColumnCountError(
            f"expected {len(schema)} columns, found {len(df.columns)}"
        )
    return df.toDF(*schema.names)


def needs_validation(df: DataFrame, schema: StructType) -> bool:
    """Return whether any source column's type could hold an unreadable value."""
    return bool(_fields_to_validate(rename_by_position(df, schema), schema))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to match the schema. An unreadable value fails the job."""
    renamed_df = rename_by_position(df, schema)
    exprs = _conversion_expressions(renamed_df, schema)
    for source in _fields_to_validate(renamed_df, schema):
        target_type = schema[source.name].dataType.simpleString()
        error = raise_error(f"{source.name} holds a value that is no {target_type}")
        exprs[source.name] = coalesce(
            exprs[source.name], when(_is_present(source), error)
        )
    return renamed_df.select(*(expr.alias(name) for name, expr in exprs.items()))


def conform_leniently(df: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`conform`, but unreadable values become null.

    Adds two columns, both null for valid rows. For invalid rows, ``bad_columns`` is a
    comma-separated list of the unreadable columns, and ``as_delivered`` holds the original row
    as a struct of strings.
    """
    converted_exprs = (
        f"`{_converted_column_name(name)}` AS `{name}`" for name in schema.names
    )
    string_casts = ", ".join(f"STRING(`{name}`) AS `{name}`" for name in schema.names)
    raw_record_expr = (
        f"IF({BAD_COLUMNS} IS NULL, NULL, struct({string_casts})) AS {RAW_RECORD}"
    )
    return _with_converted_columns(df, schema).selectExpr(
        *converted_exprs, BAD_COLUMNS, raw_record_expr
    )


def conversion_counts(df: DataFrame, schema: StructType) -> DataFrame:
    """Count present, unreadable and rounded values per column.

    Each row also has the column's position and its source and target name and type.
    """
    count_exprs = []
    for source, target in zip(
        rename_by_position(df, schema).schema, schema, strict=True
    ):
        source_col = f"`{source.name}`"
        converted_col = f"`{_converted_column_name(source.name)}`"
        is_numeric = all(
            isinstance(field.dataType, NumericType) for field in (source, target)
        )
        present = is_present_sql(source.name, source.dataType)
        unreadable = f"{present} AND {converted_col} IS NULL"
        rounded = f"{converted_col} != {source_col}" if is_numeric else "FALSE"
        count_exprs.append(
            f"array(count_if({present}), count_if({unreadable}), count_if({rounded}))"
        )
    column_metadata = {
        "column_name": schema.names,
        "column_type": [field.dataType.simpleString() for field in schema],
        "delivered_name": df.columns,
        "delivered_type": [data_type for _, data_type in df.dtypes],
    }
    index = col("index")
    return (
        _with_converted_columns(df, schema)
        .selectExpr(f"array({', '.join(count_exprs)}) AS columns")
        .selectExpr("posexplode(columns) AS (index, counts)")
        .select(
            (index + 1).alias("position"),
            *(
                lit(values)[index].alias(name)
                for name, values in column_metadata.items()
            ),
            F.expr("counts[0] AS present_values"),
            F.expr("counts[1] AS unreadable_values"),
            F.expr("counts[2] AS rounded_values"),
        )
    )


def _with_converted_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename the source columns, then add a converted copy of each and ``bad_columns``."""
    renamed_df = rename_by_position(df, schema)
    converted_cols = {
        _converted_column_name(name): expr
        for name, expr in _conversion_expressions(renamed_df, schema).items()
    }
    unreadable_names = (
        when(
            isnull(f"`{_converted_column_name(source.name)}`") & _is_present(source),
            source.name,
        )
        for source in _fields_to_validate(renamed_df, schema)
    )
    bad_columns = nullif(concat_ws(",", *unreadable_names), lit(""))
    return renamed_df.withColumns(converted_cols).withColumn(BAD_COLUMNS, bad_columns)


def _conversion_expressions(
    renamed_df: DataFrame, schema: StructType
) -> dict[str, Column]:
    return {
        target.name: convert(source.name, source.dataType, target.dataType)
        for source, target in zip(renamed_df.schema, schema, strict=True)
    }


def _fields_to_validate(renamed_df: DataFrame, schema: StructType) -> list[StructField]:
    return [
        source
        for source, target in zip(renamed_df.schema, schema, strict=True)
        if not is_safe_cast(source.dataType, target.dataType)
    ]


def _is_present(source: StructField) -> Column:
    return F.expr(is_present_sql(source.name, source.dataType))


def _converted_column_name(name: str) -> str:
    return f"{name} converted"
