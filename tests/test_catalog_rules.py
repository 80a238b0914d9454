"""Category tree and attribute rules on small made-up tables."""

from __future__ import annotations

import pytest

from builders import tables
from keelson.operators.checks import DataCheckError
from keelson.plans import categories, quality


def _cat(id, name, parent=None):
    return {"id": id, "name": name, "parent_category_id": parent}


def test_tree_paths_roots_and_missing_parents(spark):
    t = tables(spark, categories=[_cat(1, " Náutica "), _cat(2, "Cabos", 1), _cat(3, "Cabos 12mm", 2), _cat(4, "Órfã", 99)])
    got = {r.category_id: (r.root_id, r.depth, r.path) for r in categories.category_tree_paths(spark, t).collect()}
    assert got == {
        1: (1, 1, "Náutica"),
        2: (1, 2, "Náutica > Cabos"),
        3: (1, 3, "Náutica > Cabos > Cabos 12mm"),
        4: (4, 1, "Órfã"),
    }


def test_a_cycle_fails_the_tree(spark):
    t = tables(spark, categories=[_cat(1, "A", 2), _cat(2, "B", 1), _cat(3, "C")])
    with pytest.raises(DataCheckError):
        categories.category_tree_paths(spark, t)


def test_attribute_values_are_typed_by_data_type(spark):
    attrs = [{"id": 1, "name": "length_m", "data_type": "number"}, {"id": 2, "name": "waterproof", "data_type": "boolean"},
             {"id": 3, "name": "warranty_months", "data_type": "integer"}, {"id": 4, "name": "color", "data_type": "text"}]
    values = [
        {"product_variant_id": 1, "attribute_id": 1, "value": " 12.5 "},
        {"product_variant_id": 1, "attribute_id": 2, "value": "truue"},
        {"product_variant_id": 1, "attribute_id": 3, "value": "12.0"},
        {"product_variant_id": 1, "attribute_id": 4, "value": "n/a"},
        {"product_variant_id": 2, "attribute_id": 1, "value": "12,5"},
        {"product_variant_id": 2, "attribute_id": 2, "value": "TRUE"},
        {"product_variant_id": 2, "attribute_id": 3, "value": "1.5"},
        {"product_variant_id": 2, "attribute_id": 4, "value": "Azul"},
        {"product_variant_id": 2, "attribute_id": 4, "value": "Verde"},
    ]
    t = tables(spark, attributes=attrs, variant_attribute_values=values)
    typed = {(r.product_variant_id, r.raw_value): (r.clean_value, r.number_value, r.boolean_value, r.valid)
             for r in quality.variant_attributes_typed(spark, t).collect()}
    assert typed[(1, " 12.5 ")] == ("12.5", 12.5, None, True)
    assert typed[(1, "truue")] == ("truue", None, None, False)
    assert typed[(1, "12.0")] == ("12.0", 12.0, None, True)
    assert typed[(1, "n/a")] == (None, None, None, False)
    assert typed[(2, "12,5")] == ("12,5", None, None, False)
    assert typed[(2, "TRUE")] == ("TRUE", None, True, True)
    assert typed[(2, "1.5")] == ("1.5", None, None, False)
    wide = {r.product_variant_id: r for r in quality.variant_attribute_pivot(spark, t).collect()}
    assert wide[1].length_m == "12.5" and wide[1].color is None and wide[1].conflicts == 0
    assert wide[2].color is None and wide[2].conflicts == 1 and wide[2].waterproof == "TRUE"
