"""Stored spatial cells: sizes, lookups against plain scans, and the folders that a lookup reads."""

import random
import re

import pytest
from searchlink.plans.cities import CITY_BOX_LOOKUP_SQL, CITY_STORAGE_CELLS_SQL, city_box_lookup, city_storage_cells
from tests.oracle import assert_same


def test_city_jobs_match_sql(spark, sf001):
    assert_same(city_storage_cells(spark, sf001), sf001, CITY_STORAGE_CELLS_SQL)
    assert_same(city_box_lookup(spark, sf001), sf001, CITY_BOX_LOOKUP_SQL)
