"""cohortscope: measure how well a learner cohort represents the census population.

Composable DataFrame functions that load raw enrolment and census tables,
harmonise and reconcile them by year, region, age and gender, compute
shares, parity gaps and trends, run data-quality checks and export
report-ready tables, all as Spark plans.
"""

__version__ = "0.1.0"
