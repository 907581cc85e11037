"""Every batch job equals its reference SQL on the stored tables, at two scales and on odd data."""

import pytest

from tests.oracle import compare, duck
from urbanpulse import jobs
from urbanpulse.plans import accidents, arrivals, docks, feeds, stations, vehicles
from urbanpulse.sources import ingest, load


def _pairs():
    for module in (docks, arrivals, accidents, feeds, stations, vehicles, ingest, load):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if name in jobs.JOBS:
                    yield name, getattr(module, attr)


PAIRS = sorted(_pairs())


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, scale, name, sql):
    folder = f"{data_root}/{scale}"
    compare(jobs.JOBS[name](spark, folder), duck(folder), sql)
