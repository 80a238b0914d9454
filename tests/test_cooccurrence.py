"""Pairs of products are counted where two blocks of products meet, and are never shuffled."""

from __future__ import annotations

import math
import random
import re

import pytest
from keelson.plans import  recommend

SCHEMA = "customer long, product long"


def shuffled_by(df) -> str:
    return " ".join(re.findall(r"hashpartitioning\([^)]*\)", df._jdf.queryExecution().executedPlan().toString()))


@pytest.mark.parametrize("query", [recommend.co_buyer_pair_counts, recommend.product_similarity, recommend.similar_products_all])
def test_no_pair_of_products_is_shuffled(spark, sf001, query):
    assert not re.search(r"\b(item_a|item_b|a|b|small|large)#", shuffled_by(query(spark, sf001)))
