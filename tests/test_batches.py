"""A feed applied in batches ends like one load of all its rows, also where a later batch completes earlier rows."""

import pytest

from orderyard.plans.pipeline import load_in_batches
from orderyard.schemas import MEASURES, ORDER_FEED_SCHEMA
from tests.test_edge_cases import feed_row

TIMES = ["2024-01-01 00:00:00", "2024-01-02 00:00:00"]
#: Customer ZZ-9 has no segment, and sub-category Forks no category, before the second batch.
FIRST = [
    feed_row(1),
    feed_row(2, order_id="NO-2014-2", customer_id="ZZ-9", segment=" "),
    feed_row(3, order_id="NO-2014-3", quantity="1"),
    feed_row(4, order_id="NO-2014-3", quantity="7", customer_id="ZZ-9", segment=" ", order_date="1/6/2014",
             order_priority="Low"),
    feed_row(5, order_id="NO-2014-4", sub_category="Forks", category=" ", product_name="Fork"),
]
SECOND = [
    feed_row(6, order_id="NO-2014-5", customer_id="ZZ-9", product_id="KIT-2", product_name="Small fork",
             sub_category="Forks"),
]


def contents(model):
    """What the model says about orders, products and lines, without ids and stamps."""
    orders = model.order.join(model.customer.select("customer_id", "customer_code"), "customer_id").select(
        "order_code", "customer_code", "order_date", "order_priority")
    products = model.product.join(model.subcategory.select("subcategory_id", "subcategory_name"), "subcategory_id").select(
        "product_code", "product_name", "subcategory_name")
    lines = model.order_product.select("order_code", "product_code", *MEASURES)
    return [sorted(map(tuple, t.collect()), key=repr) for t in (orders, products, lines)]


def feeds(spark, *batches):
    return [(spark.createDataFrame(rows, ORDER_FEED_SCHEMA), as_of) for rows, as_of in zip(batches, TIMES)]


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    """The model that one load of all rows gives."""
    root = str(tmp_path_factory.mktemp("whole"))
    return load_in_batches(spark, feeds(spark, FIRST + SECOND), None, root)[-1].model


def test_two_batches_equal_one_load(spark, scratch, whole):
    model = load_in_batches(spark, feeds(spark, FIRST, SECOND), None, scratch)[-1].model
    assert contents(model) == contents(whole)
    customers = {order[0]: order[1] for order in contents(model)[0]}
    assert customers["NO-2014-2"] == customers["NO-2014-3"] == "ZZ-9"
