"""DataFrame helpers shared across operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, inline, lit, when

K = TypeVar("K")
V = TypeVar("V")

_MAX_CONCURRENT_JOBS = 12


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_array(rows: Iterable[Mapping[str, Any]], schema: str) -> Column:
    """Build a literal array of structs with a DDL ``schema``, such as ``"name string, n int"``."""
    rows_json = json.dumps(list(rows), default=str)
    return from_json(lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"})


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small literal DataFrame that, unlike ``createDataFrame``, needs no Python workers."""
    return spark.range(0, 1, 1, 1).select(inline(literal_array(rows, schema)))


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prepend a hash to ``keys`` to speed up sort-based windows and aggregations.

    Spark's sort is fast only when keys differ in their first eight bytes, and zero-padded IDs share
    a prefix. The groups are unchanged, but ``groupBy`` outputs an extra ``_hash`` column.
    """
    return [F.hash(*keys).alias("_hash"), *keys]


def first_match(rules: Mapping[str, Column]) -> Column:
    """Return the first matching rule's name, or null. Chain ``.otherwise`` to set a default."""
    (name, condition), *remaining = rules.items()
    return reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]), remaining, when(condition, name)
    )


def explode_matches(
    df: DataFrame, rules: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Return one row per input row and matching rule, with the rule name in ``output_col``."""
    names = array(*(when(condition, name) for name, condition in rules.items()))
    return df.withColumn(output_col, explode(names)).filter(col(output_col).isNotNull())


def map_concurrently(
    spark: SparkSession, action: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    The actions inherit the caller's job group and tags, so they can be cancelled with it.
    """
    items = list(items)
    if len(items) <= 1:
        return {item: action(item) for item in items}
    with ThreadPoolExecutor(min(len(items), _MAX_CONCURRENT_JOBS)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run distinct callables with ``map_concurrently`` and return their results in input order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())
