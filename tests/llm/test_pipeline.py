import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    kept, sizes = docs, [docs.count()]
    for name, step in corpus_pipeline.STAGES[:-1]:
        following = step(spark, kept, sf001)
        assert following.columns == docs.columns and following.schema["n_chars"].dataType == docs.schema["n_chars"].dataType, name
        kept = spark.createDataFrame(following.collect(), docs.schema)
        sizes.append(kept.count())
        if name == "quality":
            good = labels.where("quality = 1").join(docs, "doc_id")
            assert good.join(kept, "doc_id", "left_anti").count() <= 0.02 * good.count()
            assert labels.where("quality = 0").join(kept, "doc_id").count() <= 0.1 * labels.where("quality = 0").count()
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    assert tokens.count() == kept.count()


def test_stages_take_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for rows in (docs, docs.limit(0)):
        for name, step in corpus_pipeline.STAGES:
            assert step(spark, rows, odd).count() <= rows.count(), name
