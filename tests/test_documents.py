"""Order documents: which texts are read, and that written documents give the same orders again."""

import pytest
from pyspark.sql import functions as F

from orderlake.functions.json_fields import parse_object
from orderlake.plans.documents import as_order_json, order_documents
from orderlake.plans.lake_frames import LakeFrames
from orderlake.plans.model import split_order_files
from orderlake.sources.inputs import RawInputs, read_input
from conftest import data_dir


@pytest.mark.parametrize("text, valid", [
    ('{"a":1}', True), (' {"a":"]"}\n', True), ("{}", True), ('{"a":[{"b":"}"}]}', True),
    ('{"a":1}]', False), ('{"a":1}] junk', False), ('{"a":1}],[{"b":2}', False), ('{"a":1},{"end":""}]', False), ('{"a":1},{"b":2}', False),
    ('{"a":1},', False), ('{"a":1} {"b":2}', False), ('{"a":1', False), ("[]", False), ('[{"a":1}]', False), ("1", False), ('"x"', False), ("null", False), ("", False), (None, False)])
def test_only_whole_objects_are_read(spark, text, valid):
    files = spark.createDataFrame([("f", None, text)], "file_name string, arrived_at timestamp, body string")
    assert files.select(parse_object(F.col("body")).isNotNull()).first()[0] is valid
    reason = [r.reason for r in split_order_files(files)[1].collect()]
    assert reason == ["missing_order_id" if valid else "invalid_json"]


def test_documents_read_as_order_files_give_the_same_documents(spark):
    f = LakeFrames.from_inputs(RawInputs.load(spark, data_dir("odd")))
    documents = order_documents(f.raw, f.order_files.unionByName(read_input(spark, data_dir("odd"), "order_update_files"))).checkpoint()
    written = as_order_json(documents).select(F.xxhash64("value").cast("string").alias("file_name"), F.current_timestamp().alias("arrived_at"), F.col("value").alias("body"))
    again = order_documents(f.raw.limit(0), written)
    assert documents.count() > 1000
    assert sorted(map(repr, again.collect())) == sorted(map(repr, documents.collect()))


def test_written_times_are_utc(spark):
    row = spark.sql("""SELECT 'o' AS order_id, TIMESTAMP'2019-11-03 05:30:00.000001Z' AS submitted_at, CAST(NULL AS STRING) AS customer_id, 'r' AS sales_rep_id,
        named_struct('zip', 7) AS shipping_address, array(named_struct('product_id', 'p', 'quantity', 2, 'sold_price', 1.50BD)) AS products""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert as_order_json(row).first().value == ('{"orderId":"o","salesRepId":"r","submittedAt":"2019-11-03T05:30:00.000001Z","shippingAddress":{"zip":7},'
                                                    '"products":[{"productId":"p","quantity":2,"soldPrice":1.50}]}')
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
