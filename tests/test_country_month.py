"""Demand by country and month adds up to the reports by month and by country."""

import os

from pyspark.sql import functions as F

from formwright.plans import analytics


def test_country_months_add_up(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    total = lambda rows, key: {r[0]: r[1] for r in rows.groupBy(key).agg(F.sum("qty")).collect()}
    both = analytics.form_lines_by_country_month(spark, folder)
    assert total(both, "month") == total(analytics.monthly_product_demand(spark, folder), "month")
    assert total(both, "country") == total(analytics.country_product_demand(spark, folder), "country")
