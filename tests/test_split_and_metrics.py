import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from armazem.operators.evaluation import binned_auc, classification_metrics, exact_auc, leaderboard, select_best
from armazem.operators.features import balanced_weights
from armazem.operators.sampling import stratified_split


def test_split_counts_and_weights(spark):
    rows = [(float(i), 0) for i in range(12)] + [(float(i), 1) for i in range(4)]
    df = spark.createDataFrame(rows, "x double, target_recompra_90d int")
    split = stratified_split(df, "target_recompra_90d")
    counts = {(r[0], r[1]): r[2] for r in split.groupBy("target_recompra_90d", "split").count().collect()}
    assert counts == {(0, "test"): 3, (0, "train"): 9, (1, "test"): 1, (1, "train"): 3}
    w = {r.target_recompra_90d: r.weight for r in balanced_weights(split.filter(F.col("split") == "train")).collect()}
    assert math.isclose(w[0], 2 / 3) and math.isclose(w[1], 2.0)


def test_split_is_exact_with_heavy_copies_and_ignores_partitioning(spark):
    # One repeated row holds most of a class: a group of copies straddles the cut.
    rows = [(1.0, "a", 0)] * 700 + [(float(i), "b", 0) for i in range(300)] + [(2.0, None, 1)] * 101
    df = spark.createDataFrame(rows, "x double, c string, target_recompra_90d int")
    a = stratified_split(df.repartition(7), "target_recompra_90d", seed=42)
    b = stratified_split(df.repartition(3, "x"), "target_recompra_90d", seed=42)
    for out in (a, b):
        counts = {(r[0], r[1]): r[2] for r in out.groupBy("target_recompra_90d", "split").count().collect()}
        assert counts[(0, "test")] == 250 and counts[(1, "test")] == 26
        assert out.count() == df.count()
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1)), min_size=2, max_size=40))
def test_exact_auc_matches_pair_count(spark, pairs):
    df = spark.createDataFrame([(float(s), y) for s, y in pairs], "s double, y int")
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    got = exact_auc(df, "s", "y", ranges=3).first()
    if not pos or not neg:
        assert got.auc is None
        return
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert math.isclose(got.auc, wins / (len(pos) * len(neg)))
    assert got.rows == len(pairs)


def test_metrics_example_and_binned_auc(spark):
    rows = [(1, 1, 0.9), (1, 1, 0.6), (1, 0, 0.4), (0, 1, 0.6), (0, 0, 0.2)]
    df = spark.createDataFrame(rows, "y int, prediction int, p1 double")
    m = classification_metrics(df, "m", "y").first()
    assert math.isclose(m.accuracy, 0.6) and math.isclose(m.precision, 2 / 3) and math.isclose(m.recall, 2 / 3)
    assert math.isclose(m.f1_score, 2 / 3) and math.isclose(m.roc_auc, 0.75)
    assert math.isclose(binned_auc(df, "p1", "y").first().auc, 0.75)


def test_leaderboard_ties_and_best_choice(spark):
    metrics = spark.createDataFrame(
        [("a", 0.5, 0.5, 0.5, 0.5, 0.7, 0), ("b", 0.6, 0.5, 0.4, 0.5, 0.7, 1)],
        "model_name string, accuracy double, precision double, recall double, f1_score double, roc_auc double, ordinal int",
    )
    board = {(r.model_name, r.metric): r.is_best for r in leaderboard(metrics.drop("ordinal")).collect()}
    assert board[("a", "roc_auc")] and board[("b", "roc_auc")] and board[("b", "accuracy")] and not board[("a", "accuracy")]
    assert select_best(metrics).first().model_name == "a"
