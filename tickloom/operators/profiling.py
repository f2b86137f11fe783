"""Column-level data profiling for any table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and its counts of populated, null and NaN values, computed in a single pass."""
    profiles = []
    for ordinal, (name, data_type) in enumerate(df.dtypes, start=1):
        column = F.col("`{}`".format(name.replace("`", "``")))
        nan_count = (
            F.count_if(F.isnan(column))
            if data_type in ("float", "double")
            else F.lit(0).cast("bigint")
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(ordinal).alias("column_no"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                (F.count(column) - nan_count).alias("filled_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
                nan_count.alias("nan_count"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
