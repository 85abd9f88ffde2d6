"""Zone joins follow Spark's byte limit for broadcasts and give the same rows either way."""

from __future__ import annotations

from farebox.plans import models
from farebox.session import sql_conf
from tests.test_plans import plan_of


def test_zones_over_the_byte_limit_are_joined_by_shuffle(spark, sf001):
    within = models.dim_fhv_trips_from(spark, sf001)
    assert plan_of(within).count("BroadcastHashJoin") == 2
    rows = within.count()
    with sql_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1",
                          "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        over = models.dim_fhv_trips_from(spark, sf001)
        assert "BroadcastHashJoin" not in plan_of(over)
        assert over.count() == rows
