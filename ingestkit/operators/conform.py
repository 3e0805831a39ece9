"""Casting accepted rows to their target schema and adding load-time columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.casts import cast_text
from ingestkit.session import stored
from ingestkit.spec import FeedSpec, RunContext, StatementSpec


def conform_to_target(rows: DataFrame, spec: StatementSpec,
                      keep: Sequence[str] = ("meta_info_seq_id", "line_no")) -> DataFrame:
    """One ``select``: ``keep`` columns, then every field cast and renamed to its target.

    A failed cast gives NULL, never an error. A target name replaces any
    same-named input column (the manifest's year, for instance).
    """
    targets = {f.target for f in spec.fields}
    kept = [c for c in keep if c not in targets]
    return rows.select(*kept, *[cast_text(F.col(f.name), f.dtype).alias(f.target) for f in spec.fields])


def conform_feed_rows(raw: DataFrame, spec: FeedSpec, keep: Sequence[str] = ("source_file",)) -> DataFrame:
    """Raw feed text cast to the feed's declared types; unparseable values become NULL."""
    return raw.select(*keep, *[cast_text(F.col(n), t).alias(n) for n, t in spec.fields])


def known_keys(master: DataFrame, key: str = "pan") -> DataFrame:
    """The distinct keys of a master list, stored.

    Spark splits a hot key (a placeholder id on a tenth of all rows) in a join
    only if the other side is read as it is, not just made distinct by that key.
    """
    return stored(master.select(key).where(F.col(key).isNotNull()).distinct(), "known-keys")


def flag_in_master(rows: DataFrame, known: DataFrame, key: str = "pan",
                   flag: str = "valid_pan_flag") -> DataFrame:
    """``Y`` when ``key`` is in the master list, else ``N``; never drops or repeats a row.

    ``known`` lists each key once; ``known_keys`` makes it from a master list.
    """
    keys = known.select(F.col(key).alias("_master_key"), F.lit(True).alias("_hit"))
    joined = rows.join(keys, rows[key] == keys["_master_key"], "left")
    return (joined.withColumn(flag, F.when(F.col("_hit"), F.lit("Y")).otherwise(F.lit("N")))
            .drop("_master_key", "_hit"))


def with_audit_columns(df: DataFrame, ctx: RunContext,
                       cols: Sequence[str] = ("create_date", "create_by", "update_date", "update_by")
                       ) -> DataFrame:
    """Stamps the run's clock on ``*_date`` columns and its user on ``*_by`` columns."""
    return df.withColumns({c: ctx.now_col() if c.endswith("date") or c.endswith("_api")
                           else F.lit(ctx.user) for c in cols})
