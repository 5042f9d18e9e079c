"""Pad reports so that every combination of dimension values has a row, even without data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from evenstep.functions.sql import explode_literals


def fill_grid(df: DataFrame, **dimensions: Iterable[str | int]) -> DataFrame:
    """Append a null-padded row for each combination of ``dimensions``, so that grouping by them yields every group."""
    grid = df.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in dimensions.items():
        grid = grid.selectExpr("*", f"{explode_literals(values)} AS {name}")
    return df.unionByName(grid, allowMissingColumns=True)
