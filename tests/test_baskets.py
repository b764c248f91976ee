"""Itemsets, rules, sequences and merged maps against plain counting over the same purchases."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from sparkworks.plans import retail
from sparkworks.sources.tables import current_transactions, products_dim


@pytest.fixture(scope="module")
def purchases(spark, sf0001):
    """(user, day, quantity, category, brand, whether the product is known) of every current purchase."""
    products = {r["product_id"]: r for r in products_dim(spark, sf0001, ["product_id", "category", "brand"]).collect()}
    rows = current_transactions(spark, sf0001, ["user_id", "product_id", "quantity", "ts"]).collect()
    return [(r["user_id"], r["ts"].date(), r["quantity"], p and p["category"], p and p["brand"], p is not None)
            for r in rows for p in [products.get(r["product_id"])]]


@pytest.fixture(scope="module")
def brands(purchases):
    """Counts of all brand sets of up to three, and the number of monthly baskets."""
    held = defaultdict(set)
    for user, day, quantity, _, brand, _ in purchases:
        if (quantity or 0) > 0:
            held[user, day.year, day.month] |= {brand} - {None}
    return Counter(s for b in held.values() for n in (1, 2, 3) for s in combinations(sorted(b), n)), len(held)


def test_merged_category_maps(spark, sf0001, purchases):
    want = defaultdict(Counter)
    for user, _, quantity, category, _, known in purchases:
        if known and category is not None:
            want[user][category] += quantity or 0
    got = {r["user_id"]: {k: v or 0 for k, v in r["units"].items()} for r in retail.merge_category_maps(spark, sf0001).collect()}
    assert got == {user: dict(units) for user, units in want.items()} and got
