"""Every exact job equals its reference SQL, on a scale-factor folder and on the odd tables."""

import os

import pytest

from gtrack.plans import jobs
from gtrack.plans.reference_sql import by_query
from tests.compare import diff, duck

NAMES = sorted(by_query())


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.001")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(base, "odd")):
        odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=_folders(), ids=lambda p: os.path.basename(p))
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_equals_reference_sql(spark, folder, con, name):
    result = getattr(jobs, name)(spark, folder)
    problem = diff(result, con, by_query()[name])
    assert problem is None, problem
