"""Publishing a run: its results become the ledger and manifest that the next run reads.

Each publication writes a whole new version of both tables beside the earlier
ones and registers it last. Readers take the latest registered version, so a
publication that stops half-way changes nothing for them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.operators.amend import file_roots
from ingestkit.session import ScratchTables


class PublishedTables:
    """Versions of the ledger and the manifest in a folder.

    The ledger is split into ``buckets`` folders by statement: all versions of a
    record are in the same one. Rows of files that the manifest lacks stay, without a root.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def latest(self) -> int:
        """The latest version, 0 if there is none."""
        try:
            return self.spark.read.schema("version int").parquet(f"{self.path}/versions").agg(F.max("version")).first()[0] or 0
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0

    def publish(self, ledger: DataFrame, manifest: DataFrame) -> int:
        """Writes both tables as the next version and returns its number."""
        version = self.latest() + 1
        bucket = F.pmod(F.xxhash64("root_stmnt_id"), F.lit(self.buckets)).cast("int")
        rows = (ledger.drop("root_stmnt_id", "bucket")
                .join(file_roots(manifest).drop("stmnt_type"), "meta_info_seq_id", "left").withColumn("bucket", bucket))
        (rows.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.path}/ledger/version={version}"))
        manifest.write.mode("overwrite").parquet(f"{self.path}/manifest/version={version}")
        self.spark.range(version, version + 1, 1, 1).select(F.col("id").cast("int").alias("version")).write.mode(
            "append").parquet(f"{self.path}/versions")
        return version

    def ledger(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/ledger/version={self.latest()}")

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/manifest/version={self.latest()}")


def _digests(df: DataFrame, *by: str) -> DataFrame:
    """Number of rows and two sums of row hashes per group: equal for equal rows in any order, repeats counted."""
    values = [x for c in sorted(set(df.columns) - set(by)) for x in (F.col(c).isNull(), F.col(c))]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)"))
    return df.groupBy(*by).agg(F.struct(F.count("*").alias("n"), total(1).alias("one"), total(2).alias("two")).alias("digest"))


class PublishedBuckets:
    """The ledger in buckets by statement, each with a version of its own, and the manifest.

    A publication writes the buckets whose rows changed and the manifest beside what is there, and
    lists them last. Readers take the latest listed version of each bucket, so a
    publication that stops half-way changes nothing for them, and other buckets keep their
    files. A row's bucket is its root statement modulo ``buckets``, or -1 if the manifest lacks its file.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1024):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _versions(self) -> DataFrame:
        """The latest version of each bucket; the manifest's has no bucket."""
        try:
            listed = self.spark.read.schema("bucket int, version int").parquet(f"{self.path}/versions")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            listed = self.spark.createDataFrame([], "bucket int, version int")
        return listed.groupBy("bucket").agg(F.max("version").alias("version"))

    def latest(self) -> int:
        """The latest publication, 0 if there is none."""
        return self._versions().agg(F.max("version")).first()[0] or 0

    def ledger(self) -> DataFrame:
        """The published ledger, with ``bucket`` and ``version``."""
        return self.spark.read.option("mergeSchema", "false").parquet(f"{self.path}/ledger").join(
            F.broadcast(self._versions()), ["bucket", "version"], "left_semi")

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/manifest/version={self.latest()}")

    def publish(self, rows: DataFrame, manifest: DataFrame, files: DataFrame | None = None) -> int:
        """Publishes the manifest and the buckets that ``rows`` change; returns the publication's number, 0 if nothing changed.

        ``rows`` is the whole ledger, or with ``files`` (``meta_info_seq_id``) all rows of these files. Then only
        the buckets of these files are read.
        """
        last = self.latest()
        roots = file_roots(manifest).select("meta_info_seq_id", F.pmod("root_stmnt_id", F.lit(self.buckets)).cast("int").alias("bucket"))
        rows = rows.drop("bucket", "version").join(roots, "meta_info_seq_id", "left").withColumn("bucket", F.coalesce("bucket", F.lit(-1)))
        tables = ScratchTables(self.spark, "changed-buckets")
        old = self.ledger().drop("version") if last else rows.limit(0)
        if files is not None:
            own = tables.store(roots.join(files, "meta_info_seq_id", "left_semi").distinct())
            old = old.join(F.broadcast(own.select("bucket").distinct()), "bucket", "left_semi")
            rows = rows.unionByName(old.join(own, "meta_info_seq_id", "left_anti"))
        rows = tables.store(rows)
        before = _digests(old, "bucket").withColumnRenamed("digest", "old")
        changed = tables.store(_digests(rows, "bucket").join(before, "bucket", "full_outer")
                               .where(~F.col("digest").eqNullSafe(F.col("old"))).select("bucket"))
        same_manifest = last and _digests(manifest).first() == _digests(self.manifest().select(*manifest.columns)).first()
        version = 0 if same_manifest and changed.isEmpty() else last + 1
        if version:
            (rows.join(F.broadcast(changed), "bucket", "left_semi").hint("rebalance", F.col("bucket"))
             .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/ledger/version={version}"))
            manifest.write.mode("overwrite").parquet(f"{self.path}/manifest/version={version}")
            listed = changed.union(self.spark.range(1).select(F.lit(None).cast("int")))
            (listed.select("bucket", F.lit(version).alias("version")).coalesce(1)
             .write.mode("overwrite").parquet(f"{self.path}/versions/publication={version}"))
        tables.remove()
        return version
