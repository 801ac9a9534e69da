"""Business labels derived from single columns.

Each label is a chain of ``when`` branches; the first branch that matches
wins, exactly like the searched ``CASE`` the bank's reports are defined by.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def credit_tier(score: Column) -> Column:
    """Credit tier of a credit score; null for a null score.

    Cut points: below 580 Poor, below 670 Fair, below 740 Good,
    below 800 Very Good, otherwise Exceptional.
    """
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score < 580, "Poor")
        .when(score < 670, "Fair")
        .when(score < 740, "Good")
        .when(score < 800, "Very Good")
        .otherwise("Exceptional")
    )


def income_segment(income: Column) -> Column:
    """Income segment of an annual income, compared exactly on the decimal.

    Below 30,000 Mass Market, below 75,000 Mass Affluent, below 150,000
    Affluent, otherwise High Net Worth.  A null income fails every
    comparison and therefore lands in High Net Worth, which is how the
    bank's original loader classified missing incomes.
    """
    return (
        F.when(income < 30000, "Mass Market")
        .when(income < 75000, "Mass Affluent")
        .when(income < 150000, "Affluent")
        .otherwise("High Net Worth")
    )


def churn_status(days_idle: Column, thresholds: tuple[int, int, int] = (30, 60, 90)) -> Column:
    """Churn status from days since the last transaction.

    With the default thresholds: at least 90 days Churned, at least 60 At
    Risk, at least 30 Slipping, otherwise Active.  Negative days (activity
    dated after the reporting day) are Active.
    """
    slipping, at_risk, churned = thresholds
    return (
        F.when(days_idle >= churned, "Churned")
        .when(days_idle >= at_risk, "At Risk")
        .when(days_idle >= slipping, "Slipping")
        .otherwise("Active")
    )


def rfm_segment(rfm_total: Column, r_score: Column) -> Column:
    """RFM segment label from the total score (3 to 15) and the R score.

    First match wins: total at least 13 Champions; at least 10 Loyal
    Customers; at least 7 Potential Loyalists; R at least 4 New Customers;
    R at most 2 Lost; otherwise Needs Attention.  The "At Risk" branch of
    the original definition needs a total of 7 or more, which the third
    branch already takes, so that label never occurs and is not emitted.
    """
    return (
        F.when(rfm_total >= 13, "Champions")
        .when(rfm_total >= 10, "Loyal Customers")
        .when(rfm_total >= 7, "Potential Loyalists")
        .when(r_score >= 4, "New Customers")
        .when(r_score <= 2, "Lost")
        .otherwise("Needs Attention")
    )


# Loan cross-sell priority labels; the dash is an em dash (U+2014).
PRIORITY_1 = "Priority 1 — Pre-Approve Now"
PRIORITY_2 = "Priority 2 — Strong Candidate"
PRIORITY_3 = "Priority 3 — Standard Offer"


def cross_sell_priority(score: Column, income: Column) -> Column:
    """Cross-sell priority of an eligible customer, on exact income.

    Score at least 750 and income at least 75,000: priority 1; score at
    least 700 and income at least 50,000: priority 2; otherwise priority 3.
    """
    return (
        F.when((score >= 750) & (income >= 75000), PRIORITY_1)
        .when((score >= 700) & (income >= 50000), PRIORITY_2)
        .otherwise(PRIORITY_3)
    )
