"""Invoices, calendars per city and merged customers on the given tables."""

import pytest

from slotwise.operators import practice
from tests.conftest import assert_same


@pytest.mark.parametrize("job", ["monthly_invoices", "city_calendar_trial", "merge_customers"])
def test_job_matches_sql(spark, sf001, duck, job):
    assert_same(getattr(practice, f"{job}_job")(spark, sf001), duck, getattr(practice, f"{job.upper()}_SQL"))
