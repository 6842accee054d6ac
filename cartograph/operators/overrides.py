"""Analysts' edits to stored column profiles, merged over the inferred values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOOLEAN_PROPERTIES = ("is_id", "is_label", "is_categorical")


def merge_edits(profile: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per profiled column with edited properties replacing inferred ones.

    Edits must name a profiled (dataset, column_name) exactly. Per column and
    property the latest edit wins, ties to the greatest value; an empty or null
    winner clears the edit. Boolean properties accept true/false in any case.
    """
    base = profile.select(
        "dataset", "column_name", "semantic_type", "is_categorical",
        F.lit(False).alias("is_id"), F.lit(False).alias("is_label"), F.lit(None).cast("string").alias("note"),
    )
    keys = base.select("dataset", "column_name")
    applied = edits.distinct().join(keys, ["dataset", "column_name"], "left_semi")
    # Text that a boolean property can't take is no edit at all, so an earlier one stays in force.
    boolean = F.col("property").isin(*BOOLEAN_PROPERTIES)
    allowed = ~boolean | F.coalesce(F.lower("value"), F.lit("")).isin("true", "false", "")
    winners = applied.where(allowed).groupBy("dataset", "column_name", "property").agg(
        F.max(F.struct("edited_at", "value")).alias("w")
    )
    value = F.col("w.value")
    usable = value.isNotNull() & (value != "")
    lowered = F.lower(value)
    parsed = (
        F.when(F.col("property").isin(*BOOLEAN_PROPERTIES) & lowered.isin("true", "false"), lowered)
        .when(~F.col("property").isin(*BOOLEAN_PROPERTIES), value)
    )
    pivoted = (
        winners.where(usable)
        .select("dataset", "column_name", "property", parsed.alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("dataset", "column_name")
        .agg(*[F.max(F.when(F.col("property") == p, F.col("v"))).alias(f"e_{p}") for p in ("semantic_type", "note") + BOOLEAN_PROPERTIES])
    )
    touched = applied.select("dataset", "column_name").distinct().withColumn("edited", F.lit(True))
    merged = base.join(pivoted, ["dataset", "column_name"], "left").join(touched, ["dataset", "column_name"], "left")
    return merged.select(
        "dataset",
        "column_name",
        F.coalesce("e_semantic_type", "semantic_type").alias("semantic_type"),
        F.coalesce(F.col("e_is_categorical") == "true", F.col("is_categorical")).alias("is_categorical"),
        F.coalesce(F.col("e_is_id") == "true", F.col("is_id")).alias("is_id"),
        F.coalesce(F.col("e_is_label") == "true", F.col("is_label")).alias("is_label"),
        F.coalesce("e_note", "note").alias("note"),
        F.coalesce("edited", F.lit(False)).alias("edited"),
    )
