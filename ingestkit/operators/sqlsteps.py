"""User SQL steps: named views, bound parameters and key-set restriction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_view(spark: SparkSession, sql: str, name: str, inputs: Mapping[str, DataFrame] | None = None,
             cache: bool = False) -> DataFrame:
    """Runs user SQL over earlier named results and names the outcome for later steps.

    ``inputs`` are registered as temporary views first; with ``cache`` the
    result is cached under its name.
    """
    for view, df in (inputs or {}).items():
        df.createOrReplaceTempView(view)
    out = spark.sql(sql)
    out.createOrReplaceTempView(name)
    if cache:
        spark.catalog.cacheTable(name)
    return spark.table(name)


def sql_with_params(spark: SparkSession, sql: str, args: Mapping[str, object],
                    inputs: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Runs stored SQL with named parameters (``:name``) bound as values, never spliced into the text."""
    for view, df in (inputs or {}).items():
        df.createOrReplaceTempView(view)
    return spark.sql(sql, args=dict(args))


def key_set_filter(df: DataFrame, keys: DataFrame, on: str, key_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value appears in ``keys``, each kept as often as it is stored.

    A left-semi join: keys are never collected, a repeated key does not
    repeat rows, and a NULL key matches nothing.
    """
    k = keys.select(F.col(key_col or on).alias("_key"))
    return df.join(k, df[on] == k["_key"], "left_semi")
