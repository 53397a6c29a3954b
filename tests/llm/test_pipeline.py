"""All stages of the corpus pipeline on texts with NULLs, repeats and odd characters."""

import corpus_pipeline


def test_stages_hand_on_documents_and_end_in_tokens(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    # NULL and empty texts and a copy under another id; the numbers are free in the table.
    docs = docs.union(docs.where("text IS NOT NULL").limit(1).selectExpr("9000001", "text", "lang", "source", "n_chars"))
    docs = docs.union(spark.sql("SELECT 9000002, CAST(NULL AS STRING), 'en', NULL, 0L UNION ALL SELECT 9000003, '', NULL, 'x', 0L"))
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd).checkpoint()
        assert out.columns == docs.columns, name
        assert out.where("text IS NULL OR n_chars <> char_length(text)").count() == 0
        docs = out
        left.append(docs.count())
    assert left[0] > left[1] >= left[2] >= left[3] > 0
    tokens = corpus_pipeline.encode_tokens(spark, docs, odd)
    # The mix may hold several pieces of a document, so texts are compared with their repeats.
    decoded = tokens.selectExpr("doc_id", "CAST(bytes AS STRING) AS text")
    assert decoded.exceptAll(docs.select("doc_id", "text")).count() == 0
    assert tokens.count() == docs.count()


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    words = " ".join(f"word{i}" for i in range(100))
    docs = spark.createDataFrame([(1, words, "a"), (2, words + " end", "b"), (3, words, None), (4, "another text", "a")],
                                 "doc_id bigint, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]
