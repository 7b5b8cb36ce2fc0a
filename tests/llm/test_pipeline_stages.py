"""The stages of the corpus pipeline on few documents made up for the tests: odd rows, repeated rows and no rows."""

import random
import tracemalloc

import pyarrow as pa
import pytest

import corpus_pipeline
from rivulet.llm import quality, toxicity
from rivulet.llm.text_blocks import blocks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["river", "stone", "quiet", "morning", "window", "garden", "letter", "silver", "market", "winter", "harbour", "lantern"]


def _text(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables: 60 documents with repeats, a null and an empty text, rows without id, and a benchmark item."""
    folder = tmp_path_factory.mktemp("tables")
    rows = [(i, _text(i), "en", "web", None) for i in range(50)]
    rows += [(1, _text(1), "en", "web", None), (60, _text(1), None, None, 5), (None, _text(1), None, None, 5), (None, _text(99), None, None, None),
             (61, None, None, None, None), (62, "", None, None, None)]
    labels = [(i, 1, 0) for i in range(50)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    items = [(1, " ".join(_text(7).split()[10:30])), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_one_row_of_each_repeated_text_stays(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.distinct_documents(spark, docs, tables).collect()
    assert sorted(r.text for r in kept if r.text) == sorted(_text(i) for i in [*range(50), 99])
    assert {r.doc_id for r in kept if r.text == _text(1)} == {1}
    assert {r.doc_id for r in kept if not r.text} == {61, 62}


def test_benchmark_passages_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = corpus_pipeline.untested_documents(spark, docs, tables).collect()
    assert _text(7) not in {r.text for r in kept} and len(kept) == docs.count() - 1


def test_clean_documents_pass_all_stages(spark, tables):
    corpus = corpus_pipeline.run(spark, tables).collect()
    texts = [r.text for r in corpus]
    assert {_text(i) for i in [*range(50), 99]} - {_text(7)} <= set(texts) and len(texts) == len({(r.doc_id, r.text) for r in corpus})
    assert all(len(r.tokens) == r.n_tokens for r in corpus)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, tables, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), tables).count() == 0


def test_statistics_and_features_need_little_memory():
    texts = pa.record_batch([pa.array([f"Line {i} of a text made up for the test, with 12 words.\n" * 20 for i in range(4000)])], ["text"])
    for measure in (quality.statistics, toxicity.features):
        tracemalloc.start()
        for block in blocks(iter([texts])):
            measure(block.column(0))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 40 << 20
