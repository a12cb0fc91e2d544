from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


def test_one_copy_stays_of_every_text(spark):
    first, second, third = (" ".join(f"{word}{i}" for i in range(60)) for word in ("river", "stone", "cloud"))
    rows = [(1, first), (1, second), (None, third), (None, third), (None, first), (2, second), (1, first)]
    kept = corpus_pipeline.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (1, second), (None, third)], key=str)


def test_whole_pipeline_keeps_every_document_that_no_stage_rejects(spark, scratch, tokenizer_file):
    texts = [" ".join(f"{word}{(i * k) % 89}" for k in range(30 + i)) for i, word in enumerate(("river", "stone", "cloud", "field", "house", "light"))]
    ids = (1, 1, None, None, 5, 6)
    docs = spark.createDataFrame([(i, text, "en", "one source", len(text)) for i, text in zip(ids, texts)] * 2,
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, None)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    packed = corpus_pipeline.run(spark, scratch).where(F.col("length") > 0).collect()
    decoded = [tokenizer.decode([int.from_bytes(r["ids"][k:k + 4], "little") for k in range(0, len(r["ids"]) - 4, 4)]) for r in packed]
    assert sorted(decoded) == sorted(texts)
