"""Every job that has DuckDB SQL beside it must return exactly the SQL's rows, on the
regular tables and on the small tables with nulls, repeats and repeated keys."""

import importlib
import os
import pkgutil

import pytest

import tidewater.plans as plans_pkg
from oracle import assert_same


def _pairs():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        mod = importlib.import_module(f"tidewater.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper() and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append((info.name, attr[:-4].lower(), getattr(mod, attr), fn))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql,fn", PAIRS, ids=[p[1] for p in PAIRS])
def test_matches_sql(spark, folder, module, name, sql, fn):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(fn(spark, base), sql, base)
