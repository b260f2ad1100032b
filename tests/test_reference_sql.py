"""Each query against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from cohortscope import catalog as C
from cohortscope.plans import reports_sql as RS

from compare import assert_same


def test_preview_is_the_first_ten_rows_in_published_order(spark, sf001):
    got = C.preview_flagship(spark, sf001).collect()
    assert_same(C.preview_flagship(spark, sf001), sf001, RS.PREVIEW_FLAGSHIP_SQL, ordered=True)
    assert len(got) == 10
