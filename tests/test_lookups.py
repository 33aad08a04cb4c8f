"""Searches by name and by date over copies that are laid out for them."""

import datetime as dt

from slotwise.operators import history, listings
from tests.conftest import assert_same, duck_for


def _scanned(found, metric):
    """What the scan of a collected result read."""
    found.collect()
    return found._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply(metric).value()


def test_lookups_find_the_same_rows_as_full_searches(spark, sf001, odd):
    for folder in (sf001, odd):
        duck = duck_for(folder)
        assert_same(history.stored_visit_search_job(spark, folder), duck, history.SEARCH_VISITS_SQL)
        assert_same(listings.stored_day_sheet_job(spark, folder), duck, listings.DUE_REMINDERS_SQL)
