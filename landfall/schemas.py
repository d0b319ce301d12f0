"""Declared record layouts of the two feeds and of the tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# Customer record as delivered: headerless, comma separated, bound by position.
CUSTOMER = T.StructType([
    T.StructField("id", T.IntegerType(), True),
    T.StructField("custfname", T.StringType(), True),
    T.StructField("custlname", T.StringType(), True),
    T.StructField("custage", T.ShortType(), True),
    T.StructField("custprofession", T.StringType(), True),
])
CUSTOMER_FIELDS = [f.name for f in CUSTOMER.fields]

# The customer table partitioned by age keeps the partition column last.
CUSTOMER_TABLE_ORDER = ["id", "custfname", "custlname", "custprofession", "custage"]
CUSTOMER_VALUE_FIELDS = ["custfname", "custlname", "custage", "custprofession"]

# Transaction record of the delimited text staging and history tables.
TRANSACTION = T.StructType([
    T.StructField("txnno", T.IntegerType(), True),
    T.StructField("txndate", T.StringType(), True),
    T.StructField("custno", T.IntegerType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("product", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("spendby", T.StringType(), True),
])
TRANSACTION_FIELDS = [f.name for f in TRANSACTION.fields]
TRANSACTION_CONTENT = [f for f in TRANSACTION_FIELDS if f != "txnno"]

# History table: the nine columns plus the load date partition, a yyyy-MM-dd string.
HISTORY = T.StructType(TRANSACTION.fields + [T.StructField("load_dt", T.StringType(), True)])
HISTORY_FIELDS = [f.name for f in HISTORY.fields]


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
