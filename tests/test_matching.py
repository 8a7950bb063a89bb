"""Misspelt product texts find their product, however they are written."""

from palletwise.operators.matching import closest_products


def test_misspelt_texts_find_their_product(spark):
    # Made-up catalogue and typing errors.
    products = spark.createDataFrame([(3, "Velvet Mango"), (1, "Açaí Berry"), (2, "Velvet Melon")], "product_id long, product_name string")
    typed = ["Vevet Mago", " MAGO, vevet", "beryr acaí", "velvt melno", "", "???", None, "Vevet Mago"]
    got = closest_products(spark.createDataFrame([(t,) for t in typed], "typed string"), products)
    assert {r.typed: r.product_id for r in got.collect()} == {
        "Vevet Mago": 3, " MAGO, vevet": 3, "beryr acaí": 1, "velvt melno": 2, "": 1, "???": 1,
    }
    assert got.count() == 6
