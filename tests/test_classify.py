from threading import Barrier

from corpusflow.operators.classify import choose_reg


def test_settings_are_tried_side_by_side_and_the_first_best_wins(spark):
    rows = spark.createDataFrame([(f"post {i}",) for i in range(40)], "text string")
    together = Barrier(3, timeout=30)
    seen = []

    def fit(inner, reg):
        together.wait()
        seen.append((reg, inner.count()))
        return reg

    def score(model, val):
        assert val.count() > 0
        return {0.0: 0.5, 0.1: 0.75, 1.0: 0.75}[model]

    assert choose_reg(rows, fit, score, (0.0, 0.1, 1.0), at_once=3) == 0.1
    assert sorted(reg for reg, _ in seen) == [0.0, 0.1, 1.0] and len({n for _, n in seen}) == 1
