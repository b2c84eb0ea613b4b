"""End-to-end pipeline tests on a small synthetic corpus in which every filtering stage has rows to remove."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, random_text
from tests.support import collect_dicts, collect_sorted_tuples
from wakeline.llm.tokenizing import default_tokenizer_path

ITEM = random_text("item", 20)
FOOTER = random_text("footer", 12)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: random_text(n, 100 + n) for n in range(40)} | {
        n: random_text(n, 90).replace(" ", "### ") for n in range(40, 50)
    }
    texts |= {
        50: f"{random_text(50, 100)}\n{FOOTER}",
        51: f"{random_text(51, 100)}\n{FOOTER}s",
        52: texts[1],
        53: f"{texts[2]} with two more",
        54: f"{random_text(54, 100)} {ITEM}",
    }
    docs = documents(
        spark, [*texts.items(), (3, texts[3]), (None, random_text("no id", 100))]
    )
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{dataset_dir}/documents.parquet"
    )
    labels = spark.createDataFrame(
        [(n, int(n < 40)) for n in range(5, 46)], "doc_id long, quality int"
    )
    labels.write.parquet(f"{dataset_dir}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{dataset_dir}/benchmark.parquet"
    )
    return str(dataset_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, dataset, tmp_path):
    docs = spark.read.parquet(f"{dataset}/documents.parquet")
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, dataset).write.parquet(f"{tmp_path}/{name}")
        stage_output = spark.read.parquet(f"{tmp_path}/{name}")
        assert stage_output.dtypes == docs.dtypes
        removed_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_tuples(
                    docs.select("doc_id").exceptAll(stage_output.select("doc_id"))
                )
            ]
        )
        docs = stage_output
    assert removed_ids == [list(range(40, 50)), [52], [3, 53], [54]]
    assert collect_sorted_tuples(docs.filter("doc_id = 51"), "text", "n_chars") == [
        (random_text(51, 100), len(random_text(51, 100)))
    ]


def test_packed_token_ids_decode_to_cleaned_texts(spark, dataset):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    pieces = collect_dicts(corpus_pipeline.run(spark, dataset))
    texts = {
        piece["doc_id"]: tokenizer.decode(
            np.frombuffer(piece["ids"], "<u4")[:-1].tolist()
        )
        for piece in pieces
    }
    assert len(pieces) == len(texts) and texts.keys() == {None, *range(40), 50, 51}
    assert (texts[50], texts[51]) == (
        f"{random_text(50, 100)}\n{FOOTER}",
        random_text(51, 100),
    )


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in corpus_pipeline.STAGES],
    ids=lambda stage: stage.__name__,
)
def test_each_stage_handles_empty_input_and_blank_text(spark, dataset, stage):
    assert stage(spark, documents(spark, []), dataset).isEmpty()
    blank_docs = documents(spark, [(100, None), (101, ""), (None, None)])
    # None of these documents has a label, so the quality classifier rejects them all.
    expected = (
        [] if stage is corpus_pipeline.filter_by_quality else [(None,), (100,), (101,)]
    )
    assert (
        collect_sorted_tuples(stage(spark, blank_docs, dataset), "doc_id") == expected
    )
