import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents with null, empty, odd and repeated texts, and columns whose names may clash."""
    texts = [None, "", "   \n\t ", "one", "the same words here and there", "the same words here and there",
             "é ü 漢字  two  spaces \n and lines\n\nend ", " starts with a space <|endoftext|> x", "Mail a.b@example.com or +1 202 555 0101 now",
             "word " * 5000, "x" * 70 + " long " + "y" * 3000] + [f"document {i} tells of " + " ".join(str(i * k) for k in range(40)) for i in range(40)]
    rows = [(i * 3, text, ["b", "a", None, "é"][i % 4], [None, "en"][i % 2], i, 1.5, "k") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size int, quality double, key string").repartition(5)


@pytest.fixture(scope="session")
def texts(documents):
    return {row["doc_id"]: row["text"] for row in documents.collect()}
