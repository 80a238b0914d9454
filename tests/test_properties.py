"""Properties of the pair counting and scores, and shape of the plans."""

from __future__ import annotations

import numpy as np
from keelson.plans import customers, recommend


def _dense_cosine(cells):
    customers_ = sorted({c for c, _ in cells})
    products = sorted({p for _, p in cells})
    ci = {c: i for i, c in enumerate(customers_)}
    pi = {p: i for i, p in enumerate(products)}
    m = np.zeros((len(customers_), len(products)))
    for c, p in cells:
        m[ci[c], pi[p]] = 1
    norms = np.sqrt((m * m).sum(axis=0))
    sims = (m.T @ m) / np.outer(norms, norms)
    return products, sims


def test_similarity_is_symmetric_and_equals_dense_cosine(spark, odd):
    cells_df = recommend._buyer_cells(recommend.build_interactions(recommend.RetailTables.of(spark, odd)))
    cells = [(r.customer_id, r.product_id) for r in cells_df.collect()]
    products, dense = _dense_cosine(cells)
    idx = {p: i for i, p in enumerate(products)}
    got = {(r.product_id, r.other_id): r.similarity for r in recommend.similarity_from_pairs(cells_df, heavy_threshold=20).collect()}
    for (a, b), s in got.items():
        assert abs(s - dense[idx[a], idx[b]]) < 1e-9
        assert abs(s - got[(b, a)]) < 1e-12
    nonzero = int((dense > 0).sum())
    assert len(got) == nonzero


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in customers.customer_ticket_diversity(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in customers.customer_ticket_diversity(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_core_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    for df in (
        customers.top_diverse_customers(spark, sf001),
        recommend.similar_products(spark, sf001),
        recommend.build_interactions(recommend.RetailTables.of(spark, sf001)),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan
