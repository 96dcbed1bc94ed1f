"""Which JSON fields and types the vendors send, and when each was first and last seen.

Payloads are walked level by level. Each step opens all objects and arrays of one level inside
their own row, so the walk needs no shuffle, and only the distinct fields of each payload are
counted at the end. Payloads with levels left are stored every few steps, for any depth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions.time import loaded_timestamp
from feedforge.session import configure
from feedforge.sources.landing import single_json
from feedforge.sources.tables import RAW_TABLES, read_table

STEPS_PER_ROUND = 4


def _node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _scalar_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number")


def _step(state: DataFrame) -> DataFrame:
    """Note the types of all waiting ``nodes``, and put their members and elements in their place.

    ``found`` holds texts of type, space and path, which are quick to tell apart.
    """
    opened = state.withColumn(
        "nodes",
        F.transform(
            "nodes",
            lambda n: F.struct(
                n["path"].alias("path"),
                n["value"].alias("value"),
                F.try_variant_get(n["value"], "$", "array<variant>").alias("elements"),
                F.map_entries(F.try_variant_get(n["value"], "$", "map<string,variant>")).alias("members"),
            ),
        ),
    )

    def described(n: Column) -> Column:
        kind = F.when(n["elements"].isNotNull(), "array").when(n["members"].isNotNull(), "object").otherwise(_scalar_type(n["value"]))
        return F.concat(kind, F.lit(" "), n["path"])

    def below(n: Column) -> Column:
        members = F.transform(n["members"], lambda m: _node(F.concat(n["path"], F.lit("."), m["key"]), m["value"]))
        elements = F.transform(n["elements"], lambda e: _node(F.concat(n["path"], F.lit("[]")), e))
        return F.coalesce(elements, members, F.array().cast("array<struct<path:string,value:variant>>"))

    found = F.array_union("found", F.transform("nodes", described))
    return opened.select("relation", "loaded_ts", found.alias("found"), F.flatten(F.transform("nodes", below)).alias("nodes"))


def payload_fields(payloads: DataFrame) -> DataFrame:
    """``(relation, path, json_type, payloads, first_loaded_at, last_loaded_at)`` of the JSON texts in
    ``payloads`` ``(relation, value, loaded_ts)``.

    A path names the way down from the payload: ``.key`` for a member, ``[]`` for any element. A text that
    is not one valid JSON value has the type 'invalid'. NULL values are left out.
    """
    parsed = payloads.where(F.col("value").isNotNull()).select("relation", "loaded_ts", single_json("value").alias("doc"))
    valid = F.col("doc").isNotNull()
    state = parsed.select(
        "relation",
        "loaded_ts",
        F.when(valid, F.array().cast("array<string>")).otherwise(F.array(F.lit("invalid "))).alias("found"),
        F.when(valid, F.array(_node(F.lit(""), F.col("doc")))).otherwise(F.array().cast("array<struct<path:string,value:variant>>")).alias("nodes"),
    )
    done = []
    while True:
        for _ in range(STEPS_PER_ROUND):
            state = _step(state)
        state = state.checkpoint()
        done.append(state.where(F.size("nodes") == 0).select("relation", "loaded_ts", "found"))
        state = state.where(F.size("nodes") > 0)
        if state.isEmpty():
            break
    fields = reduce(DataFrame.unionByName, done).select("relation", "loaded_ts", F.explode("found").alias("field"))
    counted = fields.groupBy("relation", "field").agg(
        F.count(F.lit(1)).alias("payloads"), F.min("loaded_ts").alias("first_loaded_at"), F.max("loaded_ts").alias("last_loaded_at")
    )
    space = F.instr("field", " ")
    return counted.select(
        "relation", F.substr("field", space + 1).alias("path"), F.substr("field", F.lit(1), space - 1).alias("json_type"),
        "payloads", "first_loaded_at", "last_loaded_at",
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types in the payloads of the three raw tables."""
    configure(spark)
    raws = [
        read_table(spark, data_dir, t).select(F.lit(t).alias("relation"), "value", loaded_timestamp("_loaded_at").alias("loaded_ts"))
        for t in RAW_TABLES
    ]
    return payload_fields(reduce(DataFrame.unionByName, raws))
