import json

import pytest
from pyspark.sql import functions as F

from quarry.sources.records import export_records, import_records_strict, validate_record_lines
from quarry.sources.responses import load_responses

# Made-up record lines for the test, covering every failure kind.
LINES = [
    (1, '{"doc_id":"a.pdf","chunk_id":0,"text":"x","vec":[1.5,2]}', None),
    (2, '{"vec":[],"extra":1,"text":"q\\"uote é","chunk_id":3,"doc_id":"b"}', None),
    (3, '{"doc_id":"a.pdf","chunk_id":0,"text":"x"', "not_json"),
    (4, "", "not_json"),
    (5, "[1,2]", "not_json"),
    (6, '{"doc_id":"a","chunk_id":1,"text":"t"}', "missing_field"),
    (7, '{"doc_id":"a","chunk_id":1,"text":null,"vec":[1]}', "null_field"),
    (8, '{"doc_id":"a","chunk_id":1,"text":"t","vec":[1,null]}', "null_field"),
    (9, '{"doc_id":"a","chunk_id":"1","text":"t","vec":[1]}', "wrong_type"),
    (10, '{"doc_id":"a","chunk_id":1.5,"text":"t","vec":[1]}', "wrong_type"),
    (11, '{"doc_id":"a","chunk_id":1,"text":"t","vec":"n/a"}', "wrong_type"),
]


def test_validate_reasons(spark):
    df = spark.createDataFrame([(i, j) for i, j, _ in LINES], "line_id long, json string")
    got = {r.line_id: r.reason for r in validate_record_lines(df).collect()}
    assert got == {i: reason for i, _, reason in LINES}


def test_strict_import_fails_on_bad_line(spark):
    df = spark.createDataFrame([(i, j) for i, j, _ in LINES], "line_id long, json string")
    with pytest.raises(Exception, match="invalid record line"):
        import_records_strict(df).collect()
    good = df.filter(F.col("line_id") <= 2)
    rows = sorted(import_records_strict(good).collect())
    assert rows[0].vec == [1.5, 2.0] and rows[1].text == 'q"uote é' and rows[1].vec == []



def test_strict_import_of_checkpointed_valid_lines(spark, tmp_dir):
    # Read from Parquet and selected by a join; the checkpoint keeps the check above the join.
    path = f"{tmp_dir}/record-lines"
    spark.createDataFrame([(i, j) for i, j, _ in LINES], "line_id long, json string").write.parquet(path)
    lines = spark.read.parquet(path)
    good = validate_record_lines(lines).filter("valid").select("line_id")
    rows = import_records_strict(lines.join(good, "line_id", "left_semi").checkpoint()).collect()
    assert sorted(r.line_id for r in rows) == [1, 2]

def test_export_then_import_is_exact(spark, tmp_dir):
    # Made-up texts with quotes, control characters and characters above U+FFFF.
    records = [("d\"1", 0, 'say "hi"\\ \x01\t\n end \U0001F600 ü', [0.1, -3.4028235e38, 1e-45]),
               ("d2", 7, "", [])]
    df = spark.createDataFrame(records, "doc_id string, chunk_id int, text string, vec array<float>")
    export_records(df, tmp_dir + "/rec")
    lines = spark.read.text(tmp_dir + "/rec")
    for (line,) in lines.collect():
        assert " " not in line.split('"text"')[0]
        json.loads(line)
    back = import_records_strict(lines.select(F.monotonically_increasing_id().alias("line_id"),
                                              F.col("value").alias("json"))).collect()
    got = {(r.doc_id, r.chunk_id): (r.text, r.vec) for r in back}
    assert got[("d\"1", 0)][0] == records[0][2]
    assert got[("d\"1", 0)][1] == df.collect()[0].vec
    assert got[("d2", 7)] == ("", [])


def test_non_finite_components_export_as_null(spark, tmp_dir):
    df = spark.createDataFrame([("d", 0, "t", [float("nan"), float("inf"), 1.0])],
                               "doc_id string, chunk_id int, text string, vec array<float>")
    export_records(df, tmp_dir + "/rec")
    (line,) = spark.read.text(tmp_dir + "/rec").collect()[0]
    assert json.loads(line)["vec"] == [None, None, 1.0]


RESPONSES = [
    (1, '{"embedding":[1,2]}', [1.0, 2.0], True),
    (2, '{"embeddings":[[3,4],[5,6]]}', [3.0, 4.0], True),
    (3, '{"embedding":[],"embeddings":[[3,4]]}', [], True),
    (4, '{"embedding":"x","embeddings":[[1,2]]}', [1.0, 2.0], True),
    (5, "{}", [], True),
    (6, '{"embeddings":[]}', [], True),
    (7, " \n{ \"embedding\" : [0.5] } ", [0.5], True),
    (8, '{"embedding":[1,null],"embeddings":[[7]]}', [7.0], True),
    (9, "not json", None, False),
    (10, None, None, False),
    (11, '{"embedding":[0.1,0.2', None, False),
]


def test_response_bodies(spark):
    df = spark.createDataFrame([(i, b, 200) for i, b, _, _ in RESPONSES], "response_id long, body string, http_status int")
    got = {r.response_id: (r.vec, r.ok) for r in load_responses(df).collect()}
    for i, _, vec, ok in RESPONSES:
        assert got[i][1] == ok
        assert got[i][0] == (pytest.approx(vec) if vec else vec)
    with pytest.raises(Exception, match="is not JSON"):
        load_responses(df, strict=True).collect()
