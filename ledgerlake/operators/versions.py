"""What changed between consecutive versions of a bronze document."""

from __future__ import annotations

import hashlib
import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.bronze import STATEMENTS, parse_documents


def plain_value(value: object) -> str:
    """A JSON value as text that is equal for equal values, however members are ordered or numbers written."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{plain_value(v)}" for k, v in sorted(value.items())) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(plain_value, value)) + "]"
    if isinstance(value, float) and math.isfinite(value) and value.is_integer():
        return str(int(value))
    return json.dumps(value)


def field_digests(body: str | None) -> dict[str, str] | None:
    """A digest of every top-level field's value; None for a text that is no JSON object."""
    try:
        fields = json.loads(body or "", strict=False)
        return {k: hashlib.md5(plain_value(v).encode("utf-8", "surrogatepass")).hexdigest() for k, v in fields.items()} if isinstance(fields, dict) else None
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _digests(bodies: pd.Series) -> pd.Series:
    return bodies.map(field_digests)


def _cells() -> Column:
    """A 64-bit hash of every distinct statement cell: statement, period day, line item and value."""
    def of(label: str, field: str) -> Column:
        def period(p: Column) -> Column:
            day = F.regexp_replace(p["key"], " 00:00:00$", "")
            # Adding zero makes -0.0 equal to 0.0.
            cell = lambda m: F.xxhash64(F.lit(label), day, m["key"], m["value"].isNull(), m["value"] + F.lit(0.0))
            return F.transform(F.coalesce(F.map_entries(p["value"]), F.array()), cell)
        return F.flatten(F.transform(F.map_entries(field), period))
    return F.array_distinct(F.concat(*(of(label, field) for label, field in STATEMENTS)))


def greatest_body(described: DataFrame, objects: DataFrame) -> DataFrame:
    """One row a version; where its listed bodies differ, that of the greatest text.

    Only the bodies of such versions are compared, and only those are shuffled.
    """
    version = ["object_key", "last_modified"]
    once = described.dropDuplicates([*version, "digest"])
    contested = once.groupBy(*version).count().where("count > 1").select(*version)
    greatest = objects.join(contested, version, "left_semi").groupBy(*version).agg(F.max("body").alias("body"))
    chosen = greatest.select(*version, F.sha2("body", 256).alias("chosen"))
    return once.join(chosen, version, "left").where("chosen IS NULL OR chosen = digest").drop("chosen", "digest")


def replaced_versions(objects: DataFrame) -> DataFrame:
    """Every version with a newer one of the same key: when it was replaced, and what changed.

    Values are compared, not texts: member order, white space and number form make no difference, and NaN equals NaN.
    Bodies are read once and leave only hashes of their fields and cells, which the versions of a key are compared by.
    """
    parsed = parse_documents(objects)
    described = parsed.select(
        "object_key", "last_modified", F.sha2("body", 256).alias("digest"), F.coalesce("reason", F.lit("accepted")).alias("status"),
        F.when(F.coalesce("reason", F.lit("")).isin("", "bad_amount"), _digests("body")).alias("fields"), F.when(F.col("accepted"), _cells()).alias("cells"))
    order = Window.partitionBy("object_key").orderBy("last_modified")
    following = {f"next_{c}": F.lead(c).over(order) for c in ("last_modified", "status", "fields", "cells")}
    paired = greatest_body(described, objects).withColumns(following).where("next_last_modified IS NOT NULL")
    names = F.array_distinct(F.concat(F.map_keys("fields"), F.map_keys("next_fields")))
    changed = F.filter(names, lambda n: ~F.try_element_at("fields", n).eqNullSafe(F.try_element_at("next_fields", n)))
    return paired.select(
        "object_key", "last_modified", F.col("next_last_modified").alias("replaced_at"), "status", "next_status", F.array_sort(changed).alias("changed_fields"),
        F.when(F.col("cells").isNotNull() & F.col("next_cells").isNotNull(), F.size(F.array_except("cells", "next_cells"))).cast("long").alias("cells_lost"),
        F.when(F.col("cells").isNotNull() & F.col("next_cells").isNotNull(), F.size(F.array_except("next_cells", "cells"))).cast("long").alias("cells_gained"))
