from velostar.llm import text
from velostar.llm.text import labelled_sample, without_ids


def test_rows_without_ids(spark, monkeypatch):
    rows = [(i, "x" * (i % 5), i) for i in range(3000)] + [(None, "n", 0), (5, "again", 1), (7, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _part_of int")
    ids = spark.createDataFrame([(i, "y") for i in [5, 5, *range(1000, 1300), 10**12, None]], "doc_id long, text string")
    want = sorted([r for r in rows if r[0] != 5 and not 1000 <= (r[0] or 0) < 1300], key=repr)
    assert sorted(map(tuple, without_ids(docs, ids).collect()), key=repr) == want
    monkeypatch.setattr(text, "FILTER_BITS", 100)  # a full filter clears no row and loses none
    assert sorted(map(tuple, without_ids(docs, ids).collect()), key=repr) == want
    assert without_ids(docs, ids.limit(0)).count() == len(rows) and without_ids(docs.limit(0), ids).count() == 0


def test_only_rows_that_may_go_are_shuffled(spark, tmp_path):
    spark.range(20_000).selectExpr("id AS doc_id", "repeat('w ', 100) AS text").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = without_ids(docs, spark.range(50).withColumnRenamed("id", "doc_id"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    # The first part of the union holds the rows that the filter clears.
    clear, unsure = plan[plan.index("Union") :].split("LeftAnti")
    assert "hashpartitioning(doc_id" not in clear and "BroadcastHashJoin" in clear and "BroadcastHashJoin" in unsure
    assert kept.count() == 19_950


def test_sample_with_repeated_rows(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(300)] + [(7, "t7")] * 200, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(300)] + [(7, 1)] * 200, "doc_id long, quality int")
    for limit in (150, 400):
        assert labelled_sample(docs, labels, limit).count() == min(limit, 300)
