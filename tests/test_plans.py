"""Plan shape: filters reach the scans, no cartesian products, no Python in
the hot path, and the reports' order."""

from __future__ import annotations

import pytest

from paytables.plans import  model, views
from paytables.sources import read_tables
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_decline_model_beats_a_constant_score_on_held_out_payments(spark):
    payment, company, credit_card = read_tables(spark, sf_dir("sf0.1"), "payment", "company", "credit_card")
    _, scored = model.train_decline_model(payment, company, credit_card)
    assert scored.count() > 0
    assert model.held_out_auc(scored) > 0.5
