"""The whole corpus pipeline on a small table made for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from retailcast.llm.bpe import Codec


def test_each_stage_takes_effect_and_clean_documents_stay(spark, vocabulary, tmp_path):
    rng = random.Random(1)

    def prose(letters, n=60):
        return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]

    rows = [(i, " ".join(prose("abcdefgh" if i % 2 else "stuvwxyz")), "xx" if i % 2 else "yy") for i in range(40)]
    item = prose("abcdefgh", 14)
    near = rows[1][1].split()
    near[30] = "changed"
    secret = "AKIA" + "B" * 16  # Made up for the test.
    rows += [(100, " ".join(near), "xx"), (101, rows[2][1], "yy"), (102, " ".join(prose("abcdefgh") + item), "xx"),
             (103, " ".join([*prose("abcdefgh"), secret]), None), (104, None, "xx"), (105, "", None), (106, "12 !?", "xx"),
             (107, "черепаха крокодил обезьяна " * 20, None)]
    # Columns that jobs might use themselves.
    table = spark.createDataFrame([(*r, "s", 0, "x", "y") for r in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long, language string, found string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))

    out = corpus_pipeline.run(spark, str(tmp_path))
    got = {r.doc_id: r for r in out.withColumn("text", Codec(spark, vocabulary).decode(F.col("ids"))).collect()}
    assert len({1, 100} & set(got)) == 1 and len({2, 101} & set(got)) == 1
    assert set(got) - {1, 100, 2, 101} == {*range(40), 103} - {1, 2}
    assert all(bytes(got[i].text).decode() == text for i, text, _ in rows if i in got and i != 103)
    assert secret not in bytes(got[103].text).decode() and got[103].lang == "xx"
