import os

import pytest
from pyspark.sql import functions as F

from roadsense.llm import segmentation


@pytest.fixture(scope="module")
def pieces():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return segmentation.read_pieces(os.path.join(folder, "piece_bpe_32k.model"))


def test_sampling_is_lossless_and_reproducible(spark, pieces):
    texts = [None, "", " ", "  two  blanks ", "line\n\n\tend\r\n", "mark ▁ and 漢字 🎈", "x" * 5000, "the same words " * 50]
    rows = spark.createDataFrame(list(enumerate(texts * 2)), "id int, text string")
    runs = []
    for parts in (1, 5):
        out = rows.repartition(parts).select("id", "text", segmentation.sampled_pieces(
            F.col("text"), F.xxhash64("id"), pieces).alias("ids"))
        runs.append({r.id: r for r in out.select("*", segmentation.decoded(F.col("ids"), pieces).alias("back")).collect()})
    assert all(r.back == (r.text or "") for r in runs[0].values())
    assert all(runs[0][i].ids == runs[1][i].ids for i in runs[0])
    checked = rows.select("id", segmentation.checked_pieces(F.col("text"), F.xxhash64("id"), pieces).alias("c")).collect()
    assert all(r.c.lossless and r.c.pieces == runs[0][r.id].ids for r in checked)
    assert runs[0][7].ids != runs[0][15].ids  # another key, another draw
