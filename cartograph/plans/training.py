"""Train on any main table with any side tables and label, prepared as their profile suggests.

The side tables are aggregated to one row per id and joined once; every label is
then learned from the same stored rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartograph.functions import dates
from cartograph.operators import profiling as P
from cartograph.operators.features import aggregate_features, join_features, split_column
from cartograph.operators.models import SEED, Prepared, feature_stages, problem_type
from cartograph.session import materialize
from cartograph.sources.store import Store

# Texts with more distinct values than this aren't features: each value takes a slot of the feature vector.
MAX_CATEGORIES = 100


@dataclass
class TrainingRows:
    """One row per row of the main table: `id`, its labels, and the features `n0`, `n1`, ... and `c0`, `c1`, ..."""

    table: DataFrame
    id_column: str
    numeric: list[str]
    categorical: list[str]
    tasks: dict[str, str]  # label: classification or regression


def _number(df: DataFrame, column: str, is_date: bool) -> Column | None:
    """A date as its day number or a finite number as a double; None for other columns."""
    c, data_type = P._quoted(column), df.schema[column].dataType
    if is_date:
        return F.unix_date(dates.day_of(c, data_type)).cast("double")
    if isinstance(data_type, (T.NumericType, T.BooleanType)):
        x = c.cast("double")
        return F.when(F.abs(x) < float("inf"), x)
    return None


def prepare(main: DataFrame, main_id: str, sides: Mapping[str, tuple[DataFrame, str]], labels: Collection[str]) -> TrainingRows:
    """Profile the tables and build the feature rows; `sides` maps a name to (table, id column).

    Dates become day numbers; texts of up to `MAX_CATEGORIES` values are categories.
    Ids, labels and other texts are no features. Every main row stays, with or
    without side rows.
    """
    tables = {"": main} | {name: df for name, (df, _) in sides.items()}
    stats = P.with_cardinality(P.with_shares(P.column_stats(tables)))
    stats = stats.withColumn("task", problem_type(F.col("distinct_count"), F.col("row_count")))
    profile = {(r["dataset"], r["column_name"]): r for r in stats.collect()}  # one row per column

    features = [c for c in main.columns if c != main_id and c not in labels]
    numbers = [x for c in features if (x := _number(main, c, profile["", c]["is_date"])) is not None]
    texts = [
        P._quoted(c) for c in features
        if isinstance(main.schema[c].dataType, T.StringType) and not profile["", c]["is_date"] and 1 < profile["", c]["distinct_count"] <= MAX_CATEGORIES
    ]
    table = main.select(
        P._quoted(main_id).alias("id"), *[P._quoted(label).alias(f"label{i}") for i, label in enumerate(labels)],
        *[x.alias(f"n{i}") for i, x in enumerate(numbers)], *[x.alias(f"c{i}") for i, x in enumerate(texts)],
    )
    numeric, categorical = [f"n{i}" for i in range(len(numbers))], [f"c{i}" for i in range(len(texts))]
    for i, (name, (side, side_id)) in enumerate(sides.items()):
        measured = [x for c in side.columns if c != side_id and (x := _number(side, c, profile[name, c]["is_date"])) is not None]
        measures = [f"m{j}" for j in range(len(measured))]
        per_id = aggregate_features(side.select(P._quoted(side_id).alias("side"), *[x.alias(m) for m, x in zip(measures, measured)]), "side", measures)
        table = join_features(table, "id", per_id, "side", f"s{i}_").fillna(0, [f"s{i}_rows"])
        numeric += [f"s{i}_{c}" for c in per_id.columns if c != "side"]
    table = table.select("id", *[f"label{i}" for i in range(len(labels))], *[F.col(c).cast("double").alias(c) for c in numeric], *categorical)
    tasks = {label: profile["", label]["task"] for label in labels}
    return TrainingRows(materialize(table, "training-rows"), main_id, numeric, categorical, tasks)


def train(rows: TrainingRows, label: str, store: Store) -> DataFrame:
    """Learn one label; returns (label, id, use, predicted_class, predicted_number) per row of the main table.

    Rows without a label are to `predict`; the others are split by id into `train`
    and `test`. Preparation and model learn from train rows only and are stored
    under `models/<label>`, the quality on test rows under `quality/<label>`.
    """
    truth = F.col(f"label{list(rows.tasks).index(label)}")
    classify = rows.tasks[label] == "classification"
    use = F.when(truth.isNull(), "predict").otherwise(split_column(F.col("id")))
    table = rows.table.withColumns({"use": use, "truth": truth.cast("string" if classify else "double")})
    learn = table.where("use = 'train'")
    known = learn.agg(*[F.count(c).alias(c) for c in rows.numeric]).first().asDict() if rows.numeric else {}
    prepared = Prepared(table, "id", "truth", [c for c in rows.numeric if known[c]], rows.categorical)
    if classify:
        target = StringIndexer(inputCol="truth", outputCol="target", handleInvalid="keep").fit(learn)
        forest = RandomForestClassifier(labelCol="target", numTrees=50, maxDepth=8, seed=SEED)
        stages = [target, *feature_stages(prepared), forest, IndexToString(inputCol="prediction", outputCol="answer", labels=target.labels)]
    else:
        stages = [*feature_stages(prepared), GBTRegressor(labelCol="truth", maxIter=40, maxDepth=4, minInstancesPerNode=10, seed=SEED)]
    model = Pipeline(stages=stages).fit(learn)
    model.write().overwrite().save(store.path("models", label))

    answers = model.transform(table.where("use != 'train'"))
    predicted_class = F.col("answer") if classify else F.lit(None).cast("string")
    predicted_number = F.lit(None).cast("double") if classify else F.col("prediction")
    answers = materialize(answers.select("id", "use", "truth", predicted_class.alias("predicted_class"), predicted_number.alias("predicted_number")), "predictions")
    quality(answers.where("use = 'test'"), classify).write.mode("overwrite").parquet(store.path("quality", label))
    others = learn.select("id", "use", F.lit(None).cast("string").alias("predicted_class"), F.lit(None).cast("double").alias("predicted_number"))
    return answers.drop("truth").unionByName(others).select(
        F.lit(label).alias("label"), F.col("id").alias(rows.id_column), "use", "predicted_class", "predicted_number"
    )


def quality(tested: DataFrame, classify: bool) -> DataFrame:
    """(metric, value, baseline): accuracy against always guessing the most common label, or the error against the mean's."""
    if classify:
        share = tested.groupBy("truth").agg(F.count("*").alias("n"), F.count_if(F.col("truth") == F.col("predicted_class")).alias("hits"))
        return share.agg(F.lit("accuracy").alias("metric"), F.try_divide(F.sum("hits"), F.sum("n")).alias("value"), F.try_divide(F.max("n"), F.sum("n")).alias("baseline"))
    error = F.sqrt(F.avg(F.pow(F.col("predicted_number") - F.col("truth"), F.lit(2))))
    return tested.agg(F.lit("root_mean_squared_error").alias("metric"), error.alias("value"), F.stddev("truth").alias("baseline"))
