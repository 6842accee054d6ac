"""Find which columns refer to another dataset's key, so that unfamiliar tables can be joined row by row.

Each table is read once: an aggregate counts the rows of every value of every
text and whole-number column and notes whether those rows are all the same.
Keys, references and orphans follow from these counts and one equi-join, which
emits a row per pair of columns that share a value, never per pair of rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartograph.operators.profiling import DIGEST_MARK, LONG_TEXT, _profilable, _quoted
from cartograph.session import materialize

REFERENCE_SHARE = 0.5
COLUMN = ["dataset", "column_name"]


def _comparable(field: T.StructField) -> Column:
    """A cell as it is compared: text lower-cased and null when empty, nested values by their JSON text."""
    c = _quoted(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.nullif(F.lower(c), F.lit(""))
    return c if _profilable(field.dataType) or isinstance(field.dataType, T.BinaryType) else F.to_json(F.struct(c))


def column_values(df: DataFrame, dataset: str) -> DataFrame:
    """(dataset, column_name, kind, value, n, same_row) per distinct value of each text and whole-number column.

    `n` counts its rows; `same_row` tells whether they are equal in every column.
    Null is a value too. Long texts are replaced by a digest.
    """
    schema = "dataset string, column_name string, kind string, value string, n bigint, same_row boolean"
    fields = [f for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.IntegralType))]
    if not fields:
        return df.sparkSession.createDataFrame([], schema)
    # Hashes skip nulls, so where the nulls are is hashed as well.
    cells = [_comparable(f) for f in df.schema.fields]
    row = F.xxhash64(F.array(*[c.isNull() for c in cells]), *cells).alias("row")
    slots = [str(i) for i in range(len(fields))]
    long_form = df.select(row, *[_comparable(f).cast("string").alias(s) for f, s in zip(fields, slots)]).unpivot("row", slots, "slot", "text")
    value = F.when(F.length("text") > LONG_TEXT, F.concat(F.lit(DIGEST_MARK), F.md5("text"))).otherwise(F.col("text"))
    counts = long_form.groupBy(F.col("slot").cast("int").alias("slot"), value.alias("value")).agg(
        F.count("*").alias("n"), F.min("row").alias("low"), F.max("row").alias("high")
    )
    named = F.array(*[F.lit(f.name) for f in fields])[F.col("slot")]
    kind = F.array(*[F.lit("text" if isinstance(f.dataType, T.StringType) else "number") for f in fields])[F.col("slot")]
    return counts.select(F.lit(dataset).alias("dataset"), named.alias("column_name"), kind.alias("kind"), "value", "n", (F.col("low") == F.col("high")).alias("same_row"))


def key_references(tables: Mapping[str, DataFrame], threshold: float = REFERENCE_SHARE) -> DataFrame:
    """Columns with more than `threshold` of their distinct values in a key of another dataset.

    A key has no nulls, and rows that share its value are copies of one row. An
    empty table has no keys and refers to nothing. `orphan_rows` counts the rows
    whose value isn't in the key.
    """
    values = materialize(reduce(DataFrame.unionByName, [column_values(df, name) for name, df in tables.items()]), "column-values")
    keys = values.groupBy(*COLUMN).agg(F.bool_and(F.col("value").isNotNull() & F.col("same_row")).alias("is_key")).where("is_key")
    present = values.where(F.col("value").isNotNull())
    # One row per column of the collection, so its size follows the schema.
    in_keys = present.join(F.broadcast(keys), COLUMN, "left_semi").select(
        F.col("dataset").alias("key_dataset"), F.col("column_name").alias("key_column"), "kind", "value"
    )
    named = present.withColumnsRenamed({"dataset": "ref_dataset", "column_name": "ref_column"})
    totals = named.groupBy("ref_dataset", "ref_column").agg(F.count("*").alias("ref_values"), F.sum("n").alias("ref_rows"))
    met = named.join(in_keys, ["kind", "value"]).where("ref_dataset != key_dataset")
    matched = met.groupBy("key_dataset", "key_column", "ref_dataset", "ref_column").agg(F.count("*").alias("matched"), F.sum("n").alias("matched_rows"))
    share = F.col("matched") / F.col("ref_values")
    return matched.join(totals, ["ref_dataset", "ref_column"]).where(share > threshold).select(
        "key_dataset", "key_column", "ref_dataset", "ref_column", "ref_values", "matched",
        share.alias("share"), (F.col("ref_rows") - F.col("matched_rows")).alias("orphan_rows"),
    )
