"""Address, purchase and shipment jobs on small hand-built tables."""

from decimal import Decimal

from storefold import jobs


def _save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_customers_without_address_count_zero(spark, scratch):
    customers = [("a", "A", False), ("b", "B", False), ("c", "C", None), ("d", "D", True)]
    _save(spark, scratch, "erp_customer", customers, "id string, name string, _fivetran_deleted boolean")
    _save(spark, scratch, "customer_address", [("1", "b"), ("2", "b"), ("3", None), ("4", "x")], "id string, customer_id string")
    assert [tuple(r) for r in jobs.audit_address_coverage(spark, scratch).collect()] == [("b", "B", 2), ("a", "A", 0)]


def test_purchases_count_once_whatever_their_invoices_and_payments(spark, scratch):
    purchases = [("p1", Decimal(100), False), ("p2", Decimal(50), False), ("p3", None, False), ("p4", Decimal(7), True)]
    _save(spark, scratch, "erp_purchase", purchases, "id string, total_amount decimal(18,2), _fivetran_deleted boolean")
    documents = [
        ("i1", "Invoice", "p1", None, Decimal(60)), ("i2", "Invoice", "p1", None, Decimal(40)),
        ("i3", "Invoice", "p2", None, Decimal(50)), ("i4", "Invoice", "p4", None, Decimal(7)), ("i5", "Invoice", None, None, Decimal(9)),
        ("y1", "Payment", None, "i1", Decimal(30)), ("y2", "Payment", None, "i1", Decimal(30)), ("y2", "Payment", None, "i1", Decimal(30)),
        ("y3", "Payment", None, "i4", Decimal(7)), ("y4", "Payment", None, None, Decimal(5)),
    ]
    schema = "document_id string, document_type string, purchase_id string, invoice_id string, amount decimal(18,2)"
    _save(spark, scratch, "erp_purchase_document", documents, schema)
    assert [tuple(r) for r in jobs.purchase_to_pay(spark, scratch).collect()] == [(3, 2, 1, Decimal(150), Decimal(60))]


def test_shipments_without_a_place_have_no_distance(spark, scratch):
    nan = float("nan")
    shipments = [
        ("1", "x", "c", 0.0, 0.0, 0.0, 1.0), ("1", "x", "c", 0.0, 0.0, 0.0, 1.0), ("2", "x", "c", 0.0, 0.0, None, 1.0),
        ("3", "x", "c", 0.0, 0.0, 0.0, 180.0), ("4", "x", None, 0.0, nan, 0.0, 1.0),
    ]
    columns = "from_latitude double, from_longitude double, to_latitude double, to_longitude double"
    _save(spark, scratch, "erp_shipment", shipments, f"shipment_id string, location string, carrier string, {columns}")
    found = {r.carrier: r for r in jobs.distance_rollup(spark, scratch).collect()}
    assert [found["c"].shipments, found["c"].located, round(found["c"].total_distance), round(found["c"].max_distance)] == [3, 2, 12513, 12444]
    assert tuple(found[None]) == ("x", None, 1, 0, None, None, None)
