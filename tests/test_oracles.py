"""Every query that has a DuckDB statement beside it must return the same rows.

Queries and statements are paired by name: ``foo`` and ``FOO_SQL`` in the same
module. They run on the smallest table folder and on the folder of odd rows
(NULLs, repeated rows and repeated keys) when it is present.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.helpers import assert_same_rows, duck

MODULES = [
    "dealflow.plans.deals",
    "dealflow.plans.companies",
    "dealflow.plans.imputation",
    "dealflow.plans.metrics",
    "dealflow.plans.profiling",
    "dealflow.plans.reconcile",
    "dealflow.plans.entities",
    "dealflow.plans.vendor_rounds",
    "dealflow.plans.history",
    "dealflow.plans.ledger",
    "dealflow.plans.reports",
    "dealflow.plans.published",
    "dealflow.streaming.rounds",
]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_") and name != "EQUITY_SQL_LIST":
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, name), id=name[:-4].lower()))
    return out


PAIRS = _pairs()


def _folders():
    base = os.environ.get("TEST_DATA_DIR", "")
    out = ["sf0.001"]
    if base and os.path.isdir(os.path.join(base, "odd")):
        out.append("odd")
    return out


@pytest.fixture(scope="module", params=_folders())
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duck(path)


def test_pairs_found():
    assert len(PAIRS) >= 35


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_query_matches_sql(spark, folder, fn, sql):
    path, con = folder
    assert_same_rows(fn(spark, path), con, sql)
