"""The feed tables a deployment provides, each a Parquet dataset under one base folder.

``cust_feed``      landed lines of customer deliveries
``txn_feed``       landed lines of transaction batches
``cust_master``    the customer table as it stood before the deliveries
``landing_files``  a listing of the landing area
``load_log``       status entries of the daily transaction loads
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_of(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(path_of(base, name))


def cust_feed(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "cust_feed")


def txn_feed(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "txn_feed")


def cust_master(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "cust_master")


def landing_files(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "landing_files")


def load_log(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "load_log")
