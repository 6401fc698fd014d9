"""Reading the job's input tables from a folder of parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_or_empty(spark: SparkSession, data, schema: T.StructType) -> DataFrame:
    """Accept a DataFrame, a list of records or None; a missing source is empty."""
    if isinstance(data, DataFrame):
        return data
    return spark.createDataFrame(list(data or []), schema)


@dataclass(frozen=True)
class ErpTables:
    """The ten sales ERP tables the customer profile reads."""

    customer: DataFrame
    person: DataFrame
    email: DataFrame
    phone: DataFrame
    bridge: DataFrame
    address: DataFrame
    state: DataFrame
    country: DataFrame
    territory: DataFrame
    orders: DataFrame

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> ErpTables:
        """Build from DataFrames named as the ERP's tables."""
        return cls(
            customer=frames["sales_customer"],
            person=frames["person_person"],
            email=frames["person_email_address"],
            phone=frames["person_phone"],
            bridge=frames["business_entity_address"],
            address=frames["person_address"],
            state=frames["state_province"],
            country=frames["country_region"],
            territory=frames["sales_territory"],
            orders=frames["sales_order_header"],
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> ErpTables:
        """Read the ten tables from ``<folder>/<table>.parquet`` files."""
        from leadflow.schemas import ERP_TABLE_KEYS

        return cls.from_frames({name: read_table(spark, folder, name) for name in ERP_TABLE_KEYS})
