"""The Leads target in buckets of its match key, so that a load doesn't shuffle what is stored.

The rows carry their match key as a stored column, by which the files are
bucketed and sorted. A load then shuffles only its batch, to the same number
of partitions, and every task merges one bucket and writes one file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators.warehouse import STORED_KEY, match_key
from leadflow.schemas import TARGET_COLUMNS
from leadflow.session import TABLE_COMPRESSION
from leadflow.sources.leads_table import LeadsTable, quote_name, sql_string, target_ddl_columns


def write_in_buckets(leads: DataFrame, buckets: int, location: str) -> DataFrame:
    """``leads`` with their match key as stored at the fresh ``location``, in buckets of that key."""
    # Spark writes buckets only through a table; dropping that one leaves its files.
    name = f"leads_version_{uuid.uuid4().hex}"
    rows = leads if STORED_KEY in leads.columns else leads.withColumn(STORED_KEY, match_key())
    writer = rows.write.format("parquet").option("compression", TABLE_COMPRESSION).option("path", location)
    writer.bucketBy(buckets, STORED_KEY).sortBy(STORED_KEY).saveAsTable(name)
    written = leads.sparkSession.table(name)
    leads.sparkSession.sql(f"DROP TABLE {name}")
    return written


class BucketedLeadsTable(LeadsTable):
    """A Leads table whose versions are all written in ``buckets`` buckets.

    Choose so many that a bucket fits a task, and at least
    ``spark.sql.shuffle.partitions``: of two sides that are partitioned alike
    but for their number, Spark shuffles the one with fewer partitions again.
    The number stays the same for the life of the table.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int, root: str | None = None):
        super().__init__(spark, name, root)
        self.buckets = buckets

    def attach(self, location: str) -> None:
        """Register bucketed target data at ``location``; data in other files comes in through :meth:`take_over`."""
        self.spark.sql(
            f"CREATE TABLE {quote_name(self.name)} ({target_ddl_columns()}, {STORED_KEY} STRING) USING parquet "
            f"CLUSTERED BY ({STORED_KEY}) SORTED BY ({STORED_KEY}) INTO {self.buckets} BUCKETS LOCATION {sql_string(location)}"
        )

    def take_over(self, leads: DataFrame) -> None:
        """Start the table, which must not exist, with the rows of another target."""
        location = self.new_location()
        self.write(leads, location)
        self.attach(location)
        self._point_to(location)

    def read(self) -> DataFrame:
        return self.read_keyed().select(*TARGET_COLUMNS)

    def read_keyed(self) -> DataFrame:
        return self.spark.table(self.name)

    def write(self, df: DataFrame, location: str) -> None:
        stored = [STORED_KEY] if STORED_KEY in df.columns else []
        write_in_buckets(df.select(*TARGET_COLUMNS, *stored), self.buckets, location)
