"""Cross-validated models of total pay: the laws that hold whatever the data."""

from collections import defaultdict

from wavespark.plans import modeling


def test_models_predict_the_same_rows_and_beat_the_mean(spark, data_root):
    found = modeling.compare_pay_models(spark, f"{data_root}/sf0.01").collect()
    assert len(found) == 15 == len({(r.model, r.fold) for r in found})
    sizes, errors = defaultdict(set), defaultdict(float)
    for r in found:
        sizes[r.fold].add(r.n)
        errors[r.model] += r.n * r.rmse**2
    assert all(len(n) == 1 for n in sizes.values())
    assert all(r.r2 <= 0 for r in found if r.model == "mean")
    assert max(errors["elastic_net"], errors["tree"]) < errors["mean"]
