"""What counts as a message, on texts made up here, and topics stored in several files."""

import pyarrow.parquet as pq
import pytest

from kontor.functions.messages import decode_fields, decode_messages, typed_messages
from kontor.plans.ledger import large_transaction_alerts
from kontor.sources.topic import stored_topic_stream

KEEP = ("offset",)


def message_rows(spark, texts):
    return spark.createDataFrame([(i, bytearray(x.encode())) for i, x in enumerate(texts)], "offset long, value binary")


@pytest.mark.parametrize("text", [
    "{'trans_id': 1}", '{"trans_id":1}{"trans_id":2}', '{"trans_id":1},{"trans_id":2}', '{"trans_id":1} junk }',
    '{"trans_id":1, "amount": Infinity}', '{"trans_id":1,"x":[Infinity]}', '{"trans_id":1,"x":[1, -INF ]}', '[{"trans_id":1}]', '{"trans_id":1', "", "null"])
def test_text_that_is_not_one_object_gives_nulls(spark, text):
    row = decode_messages(message_rows(spark, [text]), KEEP).first()
    assert set(row[1:]) == {None}


def test_fields_keep_their_text(spark):
    texts = ['{"x":{"amount":1.5},"amount":2.50}', '{"trans_id":"12\\n","date":"930105\\n"}', '{"trans_id":7,"amount":NaN,"account":41403269.0}']
    nested, newline, bare = decode_messages(message_rows(spark, texts), KEEP).orderBy("offset").collect()
    assert float(nested.amount) == 2.5
    assert (bare.trans_id, bare.amount, bare.account) == ("7", None, "41403269.0")
    typed = typed_messages(message_rows(spark, texts), KEEP).orderBy("offset").collect()[1]
    assert typed.trans_id is None and typed.transaction_date is None


@pytest.mark.parametrize("text, amount", [
    ('{"x":{"amount":2.5},"amount":2.50}', "2.50"), ('{"amount":2.50,"x":[{"amount":2.5}]}', "2.50"),
    ('{"x":[[{"amount":2.5}, 1], {}],"amount":2.500,"y":{"amount":2.5}}', "2.500"),
    ('{"note":"a [x","amount":2.50,"y":"b]"}', "2.50"), ('{"note":"to Infinity, INF","amount":7.0}', "7.0"),
    ('{"note":"\\"amount\\":2.5","amount":2.5e1}', "2.5e1")])
def test_numbers_keep_the_text_of_the_top_level(spark, text, amount):
    assert decode_messages(message_rows(spark, [text]), KEEP).first().amount == amount


def test_money_is_exact_to_the_cent_however_written(spark):
    written = {"700.10": "700.10", "0.125": "0.13", "0.12499999999999999999": "0.12", "-7.005": "-7.01", "1.5e3": "1500.00",
               "41403269.0": "41403269.00", "123456789012345.67": "123456789012345.67", "0.10000000000000000001": "0.10"}
    texts = [f'{{"amount":{number}}}' for number in written]
    found = typed_messages(message_rows(spark, texts), KEEP, columns=("amount",)).orderBy("offset").collect()
    assert [str(row.amount) for row in found] == list(written.values())


def test_alerts_prefer_a_known_district(spark, scratch_dir):
    spark.createDataFrame([(1, 5), (1, None), (2, None)], "account_id long, district_id long").write.parquet(f"{scratch_dir}/account.parquet")
    spark.createDataFrame([(i, i, "930105", "CREDIT", None, 5) for i in (1, 2, 3)], (
        "trans_id long, account_id long, date string, type string, operation string, amount int")).selectExpr(
        "* except (amount)", "cast(amount as decimal(18,2)) amount").write.parquet(f"{scratch_dir}/trans.parquet")
    found = large_transaction_alerts(spark, scratch_dir, "1.00").select("trans_id", "district_id").collect()
    assert sorted(map(tuple, found)) == [(1, 5), (2, None), (3, None)]


def test_nested_parts_are_blanked_once_for_all_fields(spark, capsys):
    text = spark.createDataFrame([("{}",)], "text string")

    def blanked(*fields):
        decode_fields(text, "text", fields).explain()
        return capsys.readouterr().out.count("regexp_replace(")

    assert blanked("trans_id", "amount", "balance") == blanked("amount") > 0


def test_large_topics_are_decoded_where_they_are_read(spark, root, scratch_dir, capsys):
    def is_shuffled(files):
        folder = f"{scratch_dir}/{files}"
        spark.read.parquet(f"{root}/trans_messages.parquet").limit(100).repartition(files, "offset").write.parquet(
            f"{folder}/trans_messages.parquet")
        stored_topic_stream(spark, folder).explain()
        return "REPARTITION" in capsys.readouterr().out

    cores = spark.sparkContext.defaultParallelism
    assert is_shuffled(1) and not is_shuffled(2 * cores)


def test_files_with_one_row_group_are_dealt_out(spark, root, scratch_dir, capsys):
    table = pq.read_table(f"{root}/trans_messages.parquet")
    pq.write_table(table, f"{scratch_dir}/trans_messages.parquet", row_group_size=table.num_rows)
    splits = {"spark.sql.files.maxPartitionBytes": "20k", "spark.sql.files.openCostInBytes": "1k"}
    before = {key: spark.conf.get(key) for key in splits}
    try:
        for key, value in splits.items():
            spark.conf.set(key, value)
        stored_topic_stream(spark, scratch_dir).explain()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "REPARTITION" in capsys.readouterr().out
