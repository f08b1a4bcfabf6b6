"""Stored against recomputed bars, every status by hand."""

import datetime as dt
import math

from tidemark.operators.bars import reconcile_bars

SCHEMA = "symbol string, window_start timestamp, avg_price double, min_price double, max_price double, n_ticks long"


def test_every_status(spark):
    at = dt.datetime(2024, 1, 1)
    means = {"equal": (5.0, 5.0 + 1e-12), "far": (5.0, 5.1), "nan": (math.nan, 5.0), "infinite": (math.inf, 5.0),
             "both_nan": (math.nan, math.nan), "stored_only": (1.0, None), "computed_only": (None, 1.0)}
    side = lambda k: spark.createDataFrame([(s, at, m[k], 1.0, 9.0, 2) for s, m in means.items() if m[k] is not None], SCHEMA)
    got = {r.symbol: r.status for r in reconcile_bars(side(0), side(1)).collect()}
    assert got == {"far": "different", "nan": "different", "infinite": "different",
                   "stored_only": "missing_computed", "computed_only": "missing_stored"}
