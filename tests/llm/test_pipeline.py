from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from deadhead.llm import queries
from deadhead.llm.documents import read_table
from deadhead.workspace import materialize
from tests.builders import values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LEADING_COLUMNS = {
    queries.mix_sources: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.quality_rules: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    queries.warc_round_trip: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint"
    ),
    queries.lm_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.secret_scan: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.license_scan: (
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,"
        "labels:string,score:double"
    ),
    queries.simhash_clusters: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.token_shards: "slot:bigint,sequence_id:bigint,file:string",
    queries.repeated_passages: "doc_id:bigint,text:string,removed:array",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean,overlap:double",
    queries.top_phrases: "lang:string,rank:bigint,phrase:string,a:bigint,l:bigint,r:bigint,n:bigint,score:bigint",
    queries.exact_copies: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    corpus_pipeline.run: "slot:bigint,sequence_id:bigint,file:string",
}


def test_each_stage_drops_expected_rows_and_remaining_rows_are_sharded(spark, tmp_path):
    benchmark_text = generate_text(500, 30)
    clean_rows = [(n, generate_text(n, 400), "en", "abc"[n % 3]) for n in range(30)]
    # Synthetic cases: low-quality text, an exact duplicate, a duplicate with different whitespace, and a benchmark leak.
    bad_texts = [
        generate_text(40).replace(" ", " | "),
        clean_rows[1][1],
        clean_rows[2][1].replace("\n", " "),
        f"{generate_text(43)} {benchmark_text}",
    ]
    rows = (
        clean_rows
        + [(40 + n, text, "en", "a") for n, text in enumerate(bad_texts)]
        + make_edge_case_rows()
    )
    add_conflicting_columns(
        table(spark, rows), "kept", "document", "plan"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [(1, benchmark_text)], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs = source_df = read_table(spark, tmp_path, "documents")
    ids_by_stage = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == source_df.dtypes
        ids_by_stage.append(Counter(doc_id for (doc_id,) in values(docs, "doc_id")))
    assert [sorted(ids_by_stage[i] - ids_by_stage[i + 1]) for i in range(3)] == [
        [40, *range(900, 909)],
        [41, 42, 951],
        [43],
    ]
    assert (
        set(ids_by_stage[4]) <= set(ids_by_stage[3])
        and ids_by_stage[4] != ids_by_stage[3]
    )

    sequences = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "shards")
    ).collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == set(
        ids_by_stage[4]
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    table(spark, [(1, generate_text(953))], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = table(spark, make_edge_case_rows())
    input_ids = Counter(row[0] for row in make_edge_case_rows())

    def count_output_ids(stage):
        return Counter(
            doc_id for (doc_id,) in values(stage(spark, docs, str(tmp_path)), "doc_id")
        )

    assert sorted(input_ids - count_output_ids(corpus_pipeline.deduplicate)) == [
        901,
        902,
        951,
    ]
    assert input_ids - count_output_ids(corpus_pipeline.decontaminate) == {951: 1}
    assert Counter() < count_output_ids(corpus_pipeline.mix) <= input_ids + input_ids
    sequences = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == set(
        input_ids
    )


def test_decontaminate_drops_documents_with_13_gram_overlap_at_any_offset(
    spark, tmp_path
):
    benchmark_words = generate_text(500, 60).split()
    table(spark, [(1, " ".join(benchmark_words))], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    def make_row_with_overlap(doc_id, n_words):
        prefix = generate_text(doc_id, 8 + doc_id % 8, "de")
        suffix = generate_text(1000 + doc_id, 20, "de")
        return doc_id, " ".join(
            [prefix, *benchmark_words[doc_id % 384 // 8 :][:n_words], suffix]
        )

    docs = table(
        spark,
        [make_row_with_overlap(n, 13) for n in range(384)]
        + [make_row_with_overlap(n, 12) for n in range(384, 768, 7)],
    )
    decontaminated_df = corpus_pipeline.decontaminate(spark, docs, str(tmp_path))
    assert values(decontaminated_df, "doc_id") == [(n,) for n in range(384, 768, 7)]


def test_run_validates_config_first_and_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "shards")
    input_counts = []

    def filter_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        return docs.filter(docs.doc_id >= len(input_counts))

    def failing_stage(*_):
        raise InterruptedError

    def run_with_last_stage(last_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("one", filter_stage), ("two", filter_stage), ("last", last_stage)],
        )
        return corpus_pipeline.run(spark, input_dir, output_dir)

    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="TOKENIZER_DIR"
    ):
        patch.delenv("TOKENIZER_DIR")
        run_with_last_stage(failing_stage)
    table(spark, [], BENCHMARK_SCHEMA).write.parquet(f"{input_dir}/benchmark.parquet")
    for n_docs in (5, 9):
        input_df = add_conflicting_columns(
            table(spark, [(n, generate_text(n)) for n in range(n_docs)]), "a.b c"
        )
        input_df.write.parquet(f"{input_dir}/documents.parquet", "overwrite")
        with pytest.raises(InterruptedError):
            run_with_last_stage(failing_stage)
    sequences = run_with_last_stage(corpus_pipeline.tokenize).collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == set(
        range(4, 9)
    )
    with pytest.raises(FileExistsError):
        run_with_last_stage(failing_stage)
    assert input_counts == [5, 4, 9, 6]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    tables = {
        "documents": ([], DOCUMENT_SCHEMA),
        "pages": ([], PAGE_SCHEMA),
        "benchmark": ([(1, generate_text(1))], BENCHMARK_SCHEMA),
    }
    for name, rows_and_schema in tables.items():
        table(spark, *rows_and_schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


@pytest.mark.together
@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_corpus_returns_empty_result_with_expected_schema(
    spark, empty_corpus, query
):
    result_df = query(spark, empty_corpus)
    assert result_df.schema.simpleString().startswith(
        f"struct<{LEADING_COLUMNS[query]}"
    )
    assert result_df.collect() == []
