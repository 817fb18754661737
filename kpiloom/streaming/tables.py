"""Keyed tables on plain Parquet, upserted by hash bucket.

A keyed table is a Parquet folder partitioned by ``bucket`` =
pmod(xxhash64(key), n). An upsert computes the new contents of only the buckets
a batch touches and writes them once, to a folder of the batch. From its commit
marker on, readers take those buckets from there and the others from where they
were. A committed batch is a no-op when it is run again; one stopped after its
folder was complete resumes by committing that folder, so a stop at any point
neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from kpiloom.functions.columns import month_part
from kpiloom.session import joined_where_rows_are, shuffles_removed
from kpiloom.sources.storage import exists, names, touch

BUCKET = "bucket"
STEP = "step"


def bucket_of(key: str, buckets: int) -> Column:
    """Stable bucket of a key column (a null key has a bucket of its own value)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def by_bucket(rows: DataFrame) -> DataFrame:
    """Rows dealt so that few tasks write to each bucket; several do, as all unresolved rows share one."""
    return rows.repartition(BUCKET, month_part("period_month"))


class KeyedTable:
    """A bucketed Parquet table with batch-level commit markers."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int):
        self.spark = spark
        self.path = path
        self.schema = StructType(
            [f for f in schema.fields if f.name != BUCKET] + [StructField(BUCKET, IntegerType())]
        )
        self.key = key
        self.buckets = buckets

    @property
    def data(self) -> str:
        return f"{self.path}/batches"

    @property
    def earlier(self) -> str:
        """Where tables that earlier versions wrote have their buckets."""
        return f"{self.path}/data"

    def steps(self) -> dict[str, str]:
        """The folder of each batch that was written, oldest first; its name begins with its number."""
        return {name.split("-", 1)[1]: name for name in names(self.spark, self.data)}

    def current(self) -> dict[str, str]:
        """Each bucket's newest committed folder."""
        committed = set(names(self.spark, f"{self.path}/_commits"))
        folders = [self.earlier, *(f"{self.data}/{step}" for batch, step in self.steps().items() if batch in committed)]
        return {name: f"{f}/{name}" for f in folders for name in names(self.spark, f) if name.startswith(f"{BUCKET}=")}

    def read(self) -> DataFrame:
        """Current rows, with the ``bucket`` column."""
        return self._rows(list(self.current().values()))

    def _rows(self, folders: list[str]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(STEP, StringType())])
        rows = self.spark.createDataFrame([], self.schema)
        for base in (self.earlier, self.data):
            if some := [f for f in folders if f.startswith(f"{base}/")]:
                stored = self.spark.read.schema(schema).option("basePath", base).parquet(*some).select(*self.schema.fieldNames())
                rows = stored if len(some) == len(folders) else rows.unionByName(stored)
        return rows

    def read_buckets(self, buckets: DataFrame) -> DataFrame:
        """Current rows of the given buckets (a one-column ``bucket`` frame).

        The semi join is on the partition column, so Spark prunes the other
        partitions at runtime (dynamic partition pruning).
        """
        return self.read().join(F.broadcast(buckets), BUCKET, "left_semi")

    def mark(self, batch: str) -> None:
        """Record ``batch`` as committed without writing rows (its rows came in another batch)."""
        touch(self.spark, f"{self.path}/_commits/{batch}")

    def committed(self, batch: str) -> bool:
        return exists(self.spark, f"{self.path}/_commits/{batch}")

    def stage(self, batch: str, rows: DataFrame) -> DataFrame:
        """Write the new contents of the touched buckets for ``batch``, dealt as by ``by_bucket``, and read them."""
        steps = self.steps()
        number = 1 + max((int(step.split("=")[1].split("-")[0]) for step in steps.values()), default=0)
        target = f"{self.data}/{steps.get(batch, f'{STEP}={number:010d}-{batch}')}"
        if not exists(self.spark, f"{target}/_READY"):
            writer = rows.select(*self.schema.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "static")
            with shuffles_removed(self.spark), joined_where_rows_are(self.spark):
                writer.option("compression", "zstd").partitionBy(BUCKET).parquet(target)
            touch(self.spark, f"{target}/_READY")
        return self._rows([f"{target}/{name}" for name in names(self.spark, target) if name.startswith(f"{BUCKET}=")])

    def apply(self, batch: str) -> None:
        """Make what was staged for ``batch`` the current contents of its buckets."""
        self.mark(batch)
