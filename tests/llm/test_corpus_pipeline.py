import corpus_pipeline
from evenstep.llm.frames import store
from tests.helpers import assert_result, collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, replace_words, make_prose
from tests.llm.test_packing import brute_force


def test_each_stage_processes_previous_stage_output(spark):
    first_text = make_prose(1, 300)
    second_text = make_prose(2, 300)
    long_text = make_prose(3, 20_000)
    rows = [
        (1, f"Home | News | Contact\n{first_text}"),
        (2, first_text.replace(" ", "  ")),
        (3, replace_words(first_text, 0, 2)),
        (4, second_text),
        (4, second_text),
        (None, long_text),
        (5, " | ".join(second_text.split())),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df, doc_ids_by_stage = documents(spark, rows), []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_rows(
                    docs_df.select("doc_id").orderBy("doc_id")
                )
            ]
        )
    assert doc_ids_by_stage == [[None, 1, 2, 3, 4, 4], [None, 1, 3, 4], [None, 1, 4]]
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, "").select(
        "doc_id", "start", "length", "doc_tokens", "ids"
    )
    assert_result(
        packed_df, brute_force([(1, first_text), (4, second_text), (None, long_text)])
    )


def test_returns_no_sequences_when_all_documents_are_filtered_out(spark, tmp_path):
    documents(spark, list(enumerate(EDGE_CASE_TEXTS))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
