"""Jobs write their tables, and reruns replace rather than append."""

from __future__ import annotations

from ratecraft.plans import queries
from ratecraft.plans.context import RatingData


def test_split_job_partitions_the_clean_table(spark, sf0001):
    d = RatingData.of(spark, sf0001)
    sizes = {r.split: r.n_rows for r in queries.split_modelling_data(spark, sf0001).collect()}
    assert sum(sizes.values()) == d.m.count()
    assert sizes["train"] == d.train.count() and sizes["test"] == d.test.count()
