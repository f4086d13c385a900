"""Learning jobs, checked by held-out accuracy on the later part of the history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from dagledger.operators import models as ML
from dagledger.plans import history as H


def test_duration_forecast_beats_median_baseline(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    current = H.current(spark, root, ["state", "duration", "operator", "pool", "start_date"])
    examples = ML.duration_examples(current)
    before = F.col("start_date") < F.to_timestamp(F.lit(H.FORECAST_CUTOFF))
    train = examples.where(before).select("duration").toPandas()
    n_test = examples.where(~F.coalesce(before, F.lit(False))).count()
    got = ML.duration_forecast(current, H.FORECAST_CUTOFF).toPandas()
    assert len(got) == n_test and (got.predicted_s > 0).all()
    error = np.median(np.abs(np.log(got.predicted_s) - np.log(got.duration)))
    baseline = np.median(np.abs(np.log(np.median(train.duration)) - np.log(got.duration)))
    assert error <= 0.8 * baseline


def _auc(labels: pd.Series, scores: pd.Series) -> float:
    ranks = scores.rank().values
    pos = labels.values.astype(bool)
    n1, n0 = pos.sum(), len(pos) - pos.sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_failure_risk_ranks_held_out_failures(spark, data_dir):
    got = H.failure_risk_model(spark, f"{data_dir}/sf0.01").toPandas()
    test = got[got.split == "test"]
    assert len(test) > 0 and test.failed.any()
    assert ((got.risk >= 0) & (got.risk <= 1)).all()
    assert (got.run_risk >= got.risk - 1e-12).all()
    assert _auc(test.failed, test.risk) > 0.55
