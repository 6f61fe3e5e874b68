"""Every query with reference SQL must return the same rows as DuckDB over the same tables."""

import pytest

from revisio.functions import units
from revisio.plans import  observations, search

from .compare import assert_same, duck, sf_dir


@pytest.mark.parametrize("code", units.UNIT_CODES)
def test_every_unit_code_matches_reference_sql(spark, code):
    base = sf_dir("odd")
    assert_same(observations.unit_transforms(spark, base, code), duck(base), observations.unit_transforms_sql(code))


@pytest.mark.parametrize(("code", "method"), [("m", "eop"), ("q", "sum"), ("a", "avg"), ("wef", "avg"), ("bwem", "sum"), ("sa", "eop")])
def test_conversions_match_reference_sql(spark, code, method):
    base = sf_dir("odd")
    assert_same(observations.frequency_conversion(spark, base, code, method), duck(base), observations.frequency_conversion_sql(code, method))
