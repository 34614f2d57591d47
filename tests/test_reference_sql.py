"""Every job with an exactly stated result agrees with its reference SQL, run by DuckDB
over the same exports, on the small table copy that holds nulls, repeated rows and
repeated keys."""

import pytest
from platewise.operators import orders, promotions, restaurants, retention
from tests.compare import assert_same


def test_cohort_retention_with_a_small_minimum(spark, sf001):
    """At this scale no cohort reaches 50 users; a lower minimum must match too."""
    from platewise.operators.orders import first_delivered_orders
    from platewise.sources import Marketplace

    m = Marketplace(spark, sf001)
    df = retention.cohort_retention(first_delivered_orders(m.current_orders), m.cities, minimum_users=5)
    assert df.count() > 0
    assert_same(df, sf001, retention.COHORT_RETENTION_SQL.replace(">= 50", ">= 5"))
