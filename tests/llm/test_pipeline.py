import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from siltworks.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, collect_sorted_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(18)
    text_a, text_b, text_c, passage = (
        generate_text(rng, num_words) for num_words in (300, 300, 9000, 60)
    )
    reworded = text_a.replace(" ", " quite another word ", 1)
    # Exceeds the edit limit for line deduplication, but is still a near-duplicate document.
    extended = f"{text_a} {generate_text(rng, 30)}"
    texts = [
        text_a,
        text_a,
        extended,
        f"{passage}\n{text_b}",
        f"{text_c}\n{passage}",
        reworded,
    ]
    texts += EDGE_CASE_TEXTS
    rows = [
        (n, text, None, "small" if n < 4 else None, None)
        for n, text in enumerate(texts)
    ]
    docs = documents(
        spark, [*rows, rows[3]], ", lang string, source string, n_chars long"
    )

    stage_outputs, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = stage_outputs[name] = spark.read.parquet(str(tmp_path / name))

    def get_doc_ids(stage_name):
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(stage_outputs[stage_name], "doc_id")
        ]

    assert get_doc_ids("quality_rules") == [0, 1, 2, 3, 3, 4, 5]
    assert get_doc_ids("line_dedup") == [0, 2, 3, 3, 4]
    assert collect_sorted_rows(
        stage_outputs["line_dedup"], "doc_id", "text", "n_chars"
    )[-1] == (4, text_c, len(text_c))
    assert get_doc_ids("near_dedup") == [0, 3, 4]
    assert get_doc_ids("mix_sources") == [0, 0, 0, 3, 3, 3, 4]
    chunks = stage_outputs["packing"].collect()
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == {
        0: 3,
        3: 3,
        4: 1,
    }
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in chunks)
    assert max(chunk.offset + chunk.length for chunk in chunks) == 4096


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.chat_perspectives,
        queries.document_token_counts,
        queries.near_duplicate_embeddings,
        queries.page_texts,
        queries.document_licenses,
        queries.document_quality,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
