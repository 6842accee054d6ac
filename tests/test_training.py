from cartograph.plans.training import prepare, train
from cartograph.sources.store import Store


def test_learns_class_and_number_from_side_rows(spark, tmp_path):
    main = spark.range(300).selectExpr(
        "id", "concat('serial ', id) AS serial", "'one' AS always", "CAST(NULL AS double) AS nothing",
        "IF(id % 10 = 0, NULL, IF(id % 3 = 0, 'bad', 'good')) AS state", "IF(id % 10 = 1, NULL, 5.0 * (id % 7) + id / 1000) AS cost",
    )
    side = spark.range(600).selectExpr("id % 290 AS owner", "CAST((id % 290) % 3 AS double) AS x", "(id % 290) % 7 AS id")
    rows = prepare(main, "id", {"side": (side, "owner")}, ["state", "cost"])
    assert rows.tasks == {"state": "classification", "cost": "regression"}
    store = Store(spark, str(tmp_path))
    for label, answer, other in (("state", "predicted_class", "predicted_number"), ("cost", "predicted_number", "predicted_class")):
        out = train(rows, label, store).collect()
        assert len(out) == 300 and {r["use"] for r in out} == {"train", "test", "predict"}
        assert all((r[answer] is None) == (r["use"] == "train") and r[other] is None for r in out)
        quality = spark.read.parquet(f"{tmp_path}/quality/{label}").first()
        assert quality["value"] > 0.9 if label == "state" else quality["value"] < 0.3 * quality["baseline"]
