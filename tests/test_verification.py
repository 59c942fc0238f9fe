from datetime import datetime, timezone

import pytest
from made_up_tables import  at
from aeolus.plans import reports


def test_error_laws(spark, sf001):
    for r in reports.evaluate_models(spark, sf001).collect():
        if r.temp_n:
            assert r.temp_rmse + 1e-12 >= r.temp_mae >= abs(r.temp_bias) - 1e-12


def _ts(h):
    return datetime(2025, 3, 22, h, tzinfo=timezone.utc)
