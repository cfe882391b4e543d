import pytest

from tests.support import shuffles_by_table
from waybill.plans.queries import star_schema_build


def test_dimension_key_assignment_adds_no_shuffle(spark, folders, warehouse):
    with shuffles_by_table() as shuffle_bytes:
        star_schema_build(spark, folders["sample"], warehouse)
    assert [
        shuffle_bytes[table] for table in ("dim_customer", "dim_seller", "dim_product")
    ] == [0, 0, 0]
