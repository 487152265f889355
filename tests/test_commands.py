import os

from quarry.commands import outcome


def test_programs_share_files_only(spark, tmp_dir, capsys):
    # Documents and probe words made up for the test.
    path = lambda name: os.path.join(tmp_dir, name)
    spark.createDataFrame([("a.txt", "Red apples and green apples."), ("b.txt", "Blue sky.")], "doc_id string, text string").write.parquet(path("docs"))
    spark.createDataFrame([("b.txt", "Grey sky, red clouds.")], "doc_id string, text string").write.parquet(path("more"))
    spark.createDataFrame([(1, "red", "green")], "pair_id long, left_word string, right_word string").write.parquet(path("pairs"))
    spark.createDataFrame([(1, "a", "b", "c", "d")], "set_id long, a string, b string, c string, expected string").write.parquet(path("sets"))
    root = path("index")
    assert outcome(spark, ["index", "--documents", path("docs"), "--root", root, "--embedder", "token_hash"]) == (0, 2)
    assert outcome(spark, ["update", "--documents", path("more"), "--root", root]) == (0, 2)
    assert outcome(spark, ["inspect", "--root", root])[0] == 0
    capsys.readouterr()
    assert outcome(spark, ["search", "--root", root, "--text", "grey sky", "-k", "1"]) == (0, 1)
    assert capsys.readouterr().out.splitlines()[1].split("\t")[2:] == ["b.txt", "0", "Grey sky, red clouds."]
    assert outcome(spark, ["vocabulary", "--root", root, "--output", path("words")]) == (0, 7)
    rows = [r.value for r in spark.read.text(path("words")).collect()]
    assert rows[:3] == ["word,freq", "apples,2", "red,2"]
    assert outcome(spark, ["evaluate", "--pairs", path("pairs"), "--analogies", path("sets"), "--output", path("report")]) == (0, 2)


def test_failures_are_named(spark, tmp_dir, capsys):
    root = os.path.join(tmp_dir, "none")
    assert outcome(spark, ["search", "--root", root]) == (1, None)
    assert outcome(spark, ["search", "--root", root, "--text", "sky"]) == (2, None)
    os.makedirs(root)
    assert outcome(spark, ["search", "--root", root, "--text", "sky"]) == (3, None)
    assert outcome(spark, ["vocabulary", "--root", root, "--output", tmp_dir]) == (1, None)
    reasons = capsys.readouterr().err
    assert all(said in reasons for said in ("--text", "does not exist", "incomplete", "exists already"))
