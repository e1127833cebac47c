"""Every corpus operator, and the pipeline, on empty tables and on rows of nulls, repeats and clashing columns.

All rows are made up for these tests.
"""

import corpus_pipeline
import pytest

from dockflow.llm import inner_product_topk
from dockflow.llm import  reply_trees

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use inside.
CLASH = ["node", "class_id", "leaf", "id", "features", "raw", "row", "size", "band", "root", "values", "n", "block",
         "owner", "found", "line", "own", "low", "high", "text_key", "probability", "prediction", "kept"]
LONG = " ".join(f"word{i % 977} and{i % 13}" for i in range(60_000))
ROWS = [(1, "A plain text of some words that nobody else wrote down here.", "en", "s", 61),
        (1, "A plain text of some words that nobody else wrote down here.", "en", "s", 61),
        (2, None, None, None, None), (3, "", "en", "s", 0), (4, "  \n\n \t", None, "s", 6), (5, LONG, "en", "s", len(LONG)),
        (None, "A text without an id, kept as it is in this corpus.", None, None, None), (None, None, None, None, None),
        (6, "\x00 🙂 é ▁ !?".encode("utf-16", "surrogatepass").decode("utf-16"), "xx", "s", 9)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS).selectExpr("*", *[f"'x' as `{c}`" for c in CLASH]).cache()


def benchmark(spark):
    return spark.createDataFrame([(1, "Which of these words did nobody write? The seventh one."), (2, None), (None, ""),
                                  (1, "Which of these words did nobody write? The seventh one.")], "item_id long, text string")


def test_no_vectors_or_messages(spark):
    vectors = spark.createDataFrame([(None, None), (1, None), (20, []), (40, [])], "vec_id long, embedding array<double>")
    scaled = inner_product_topk.scaled_vectors(vectors.selectExpr("*", "1 as id", "2 as v"))
    assert sorted(map(tuple, inner_product_topk.top_inner_products(scaled).collect())) == [(20, 1, 40, 0), (40, 1, 20, 0)]
    turns = spark.createDataFrame([(None, None, None, None), (1, None, "assistant", None), (1, 1, None, "x"), (1, 1, None, "x")],
                                  "conv_id long, turn long, role string, text string").selectExpr("*", "1 as node_id", "2 as branch")
    assert {r.conv_id: r.n_turns for r in reply_trees.conversation_digests(turns).collect()} == {None: 1, 1: 3}
    assert reply_trees.conversation_digests(turns.limit(0)).collect() == []


def test_pipeline(spark, docs, tmp_dir):
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    benchmark(spark).write.parquet(f"{tmp_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (5, 0), (None, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    got = corpus_pipeline.run(spark, tmp_dir)
    assert {r.doc_id for r in got.collect()} >= {1, 5, None, 6}
    assert set(docs.columns) < set(got.columns)
