from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents with odd rows: null and empty texts, copies, a near copy, a long text, and clashing extra columns."""
    base = " ".join(f"w{k}" for k in range(60))
    rows = [
        (1, base), (2, base), (3, base.replace("w59", "other")), (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, "ONE"),
        (9, "Some quite different words stand here and nothing of it is found elsewhere at all."),
        (10, " ".join(f"v{k % 977}" for k in range(30_000))), (11, f"Intro of its own comes first. {base} And an end of its own."),
        (12, "tab\tand  double spaces\r\nit's <|endoftext|> é ß"),
    ]
    rows = [(i, t, "en", "x", "y", 1) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, words string, n int").repartition(3).cache()
