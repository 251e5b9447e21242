import corpus_pipeline
from pulcro.llm import stages
from pulcro.llm.tables import DOCUMENT_COLUMNS, SCHEMAS, read_corpus
from pulcro.session import materialize
from tests.helpers import assert_rows, write_tables
from tests.llm.samples import make_df, with_conflicting_columns

# Dummy password, not a real credential.
FAKE_SECRET = "password=madeUpForThisTest1"


def test_each_stage_processes_previous_stage_output(
    spark, small_dir, documents, byte_ids, tmp_path
):
    base_doc = next(
        doc for doc in documents if doc["lang"] == "en" and len(doc["text"]) > 2000
    )
    reversed_text = " ".join(reversed(base_doc["text"].split()))
    injected_docs = [
        base_doc,
        {"doc_id": 1001, "text": base_doc["text"] + " The end."},
        {"doc_id": 1002, "text": f"{reversed_text} {FAKE_SECRET}"},
        {"doc_id": 1003, "text": None, "lang": "en"},
        {"doc_id": 1004, "text": "", "lang": "en"},
        {"doc_id": 1005, "text": "123 456 !!!"},
        {
            "doc_id": None,
            "text": " ".join(f"the other thing {n} is" for n in range(20_000)),
        },
    ]
    tables = write_tables(tmp_path, small_dir, documents=documents + injected_docs)
    docs, outputs = read_corpus(spark, tables), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "kept", "secrets", "length"),
                tables,
            )
        )
        outputs.append(docs.collect())
    language_filtered, deduplicated, redacted, packed = outputs

    assert all(tuple(rows[0].asDict()) == DOCUMENT_COLUMNS for rows in outputs[:-1])
    assert {row.doc_id for row in language_filtered} == {
        doc["doc_id"] for doc in documents
    } | {1001, 1002, None}
    assert {row.lang for row in language_filtered if row.doc_id in (1001, 1002)} == {
        "en"
    }
    ids = [row.doc_id for row in deduplicated]
    assert (
        1001 not in ids
        and {1002, None} <= set(ids)
        and len(ids) == len({row.text for row in deduplicated}) > 150
    )
    redacted_by_id = {row.doc_id: row for row in redacted}
    assert redacted_by_id.keys() == set(ids)
    assert redacted_by_id[1002].text.endswith("password=<SECRET>") and redacted_by_id[
        1002
    ].n_chars == len(redacted_by_id[1002].text)
    assert all(
        redacted_by_id[row.doc_id] == row
        or "<SECRET>" in redacted_by_id[row.doc_id].text
        for row in deduplicated
    )
    assert {row.doc_id for row in packed} == redacted_by_id.keys()
    assert sum(row.length for row in packed) == sum(
        len(byte_ids(row.text)) + 1 for row in redacted
    )


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs = make_df(spark, [(1, "words"), (2, "42"), (3, None)], SCHEMAS["documents"])
    assert_rows(
        stages.filter_by_language_score(spark, docs, "").select("doc_id"), [(1,)]
    )


def test_empty_corpus(spark, small_dir, tmp_path):
    packed = corpus_pipeline.run(spark, write_tables(tmp_path, small_dir, documents=[]))
    assert packed.columns[-2:] == ["sequence_id", "offset"] and packed.count() == 0
