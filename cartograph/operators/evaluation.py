"""Model quality as DataFrame aggregates: classification metrics and top-k ranking metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """accuracy and weighted precision, recall and F1 (weights = true label counts) of (prediction, truth)."""
    pairs = predictions.groupBy("truth", "prediction").agg(F.count(F.lit(1)).alias("n")).persist()
    total = pairs.agg(F.sum("n").alias("total"), F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n")).otherwise(0)).alias("hits"))
    true_counts = pairs.groupBy(F.col("truth").alias("label")).agg(F.sum("n").alias("support"))
    pred_counts = pairs.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    hits = pairs.where(F.col("truth") == F.col("prediction")).select(F.col("truth").alias("label"), F.col("n").alias("tp"))
    per = true_counts.join(pred_counts, "label", "left").join(hits, "label", "left").fillna(0, ["predicted", "tp"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.col("tp") / F.col("support")
    per = per.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    weighted = per.withColumn("f1", f1).agg(
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )
    acc = total.select((F.col("hits") / F.col("total")).alias("accuracy"))
    parts = acc.select(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"))
    for name in ("weighted_precision", "weighted_recall", "weighted_f1"):
        parts = parts.unionByName(weighted.select(F.lit(name).alias("metric"), F.col(name).alias("value")))
    return parts


def top_k_metrics(ranked: DataFrame, ks: list[int]) -> DataFrame:
    """hit_rate and mrr at each k for rows of (ranking array, truth)."""
    position = F.array_position(F.col("ranking"), F.col("truth"))
    aggs = []
    for k in ks:
        within = (position > 0) & (position <= k)
        aggs += [F.avg(within.cast("double")).alias(f"h{k}"), F.avg(F.when(within, 1.0 / position).otherwise(0.0)).alias(f"m{k}")]
    one = ranked.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"h{k}").alias("hit_rate"), F.col(f"m{k}").alias("mrr")) for k in ks]))
    return one.select(rows.alias("r")).select("r.k", "r.hit_rate", "r.mrr")
