"""Groups of similar customers: their size, their ranges, and that none can be cut further."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailbank.operators.anonymous import anonymous_groups, best_cut
from retailbank.plans import reports


@pytest.mark.parametrize("task_points", [200_000, 40])
@pytest.mark.parametrize("copy", ["medium_dir", "odd_dir"])
def test_groups_keep_their_laws(spark, request, copy, task_points):
    folder = request.getfixturevalue(copy)
    _, customers = reports.report_inputs(spark, folder)
    rows = customers.withColumn("churned", F.col("customer_id") % 3 == 0)
    groups = anonymous_groups(rows, task_points=task_points).collect()
    grouped = rows.dropna(subset=["age", "credit_score", "annual_income"]).collect()
    members = {i: [] for i in range(len(groups))}
    for r in grouped:
        (home,) = [i for i, g in enumerate(groups) if g.age_from <= r.age <= g.age_to and g.credit_score_from <= r.credit_score <= g.credit_score_to and g.annual_income_from <= r.annual_income <= g.annual_income_to]
        members[home].append(r)
    for i, g in enumerate(groups):
        own = members[i]
        assert g.customers == len(own) >= 10
        assert (g.with_loan, g.churned) == (sum(bool(r.has_active_loan) for r in own), sum(r.churned for r in own))
        points = np.array([[r.age, r.credit_score, float(r.annual_income)] for r in own])
        assert (points.min(axis=0) == [g.age_from, g.credit_score_from, float(g.annual_income_from)]).all()
        for values in points.T:  # no value cuts it in two large enough parts
            assert all(min((values <= v).sum(), (values > v).sum()) < 10 for v in values)
    assert len(groups) > 1


def test_the_registered_job_and_too_few_customers(spark, small_dir):
    churned = reports.run_churn_flags(spark, small_dir).where("churn_status = 'Churned'").count()
    assert 0 < reports.run_anonymous_customer_groups(spark, small_dir).agg(F.sum("churned")).first()[0] <= churned
    _, customers = reports.report_inputs(spark, small_dir)
    few = customers.dropna(subset=["age", "credit_score", "annual_income"]).limit(9).withColumn("churned", F.lit(None).cast("boolean"))
    assert anonymous_groups(few).isEmpty() and anonymous_groups(few.where("false")).isEmpty()


def test_cuts_are_even_and_keep_equal_values_together():
    points = np.array([[1, 5], [1, 6], [2, 7], [2, 8]])
    assert best_cut(points, np.array([10, 10, 10, 10]), 10).tolist() == [True, True, False, False]
    assert best_cut(points, np.array([1, 1, 1, 1]), 3) is None
