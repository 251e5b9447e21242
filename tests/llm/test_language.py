import statistics
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from pulcro.llm.language import fit_language_model, identify_language, count_ngrams
from pulcro.llm.queries import document_languages
from tests.helpers import load, get_physical_plan, collect_sorted_rows, write_tables
from tests.llm.samples import make_df, make_documents_df, with_conflicting_columns

LABELLED_TEXTS = [
    ("the quick brown fox jumps over the lazy dog with the others", "en"),
    ("der schnelle braune Fuchs springt über den faulen Hund und nicht zurück", "de"),
    ("быстрая бурая лиса прыгает через ленивую собаку", "ru"),
    ("never learned", None),
    (None, "xx"),
    ("12345 !!!", "yy"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, LABELLED_TEXTS, "text string, lang string"), "label"
        )
    )


def test_ngrams_are_counted_per_row_with_normalized_case_and_separators():
    texts = ["", "Abab, 12  ab", "x", "abab ab"]
    rows, buckets, counts = count_ngrams(pa.array(texts))
    expected = Counter(
        " abab ab "[i : i + n] for n in range(1, 5) for i in range(10 - n)
    )
    assert sorted(counts[rows == 1]) == sorted(expected.values())
    assert buckets[rows == 1].tolist() == buckets[rows == 3].tolist()
    assert [counts[rows == row].sum() for row in (0, 2)] == [1, 6]


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in load(data_dir, "documents")}
    results = collect_sorted_rows(document_languages(spark, data_dir))
    assert {row[:2] for row in results} == {
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in labels
    }
    assert (
        statistics.mean(
            prediction == labels[doc_id]
            for doc_id, held_out, prediction, _ in results
            if held_out
        )
        >= 0.95
    )
    assert all(0.25 <= score <= 1 for *_, score in results)


def test_held_out_labels_do_not_leak_into_training(
    spark, small_dir, documents, tmp_path
):
    def poison_held_out_label(doc):
        return (
            doc | {"lang": "leak"}
            if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
            else doc
        )

    tables = write_tables(
        tmp_path,
        small_dir,
        documents=[
            *map(poison_held_out_label, documents),
            {"text": "no id", "lang": "leak"},
        ],
    )
    assert {
        prediction
        for _, _, prediction, _ in collect_sorted_rows(
            document_languages(spark, tables)
        )
    } == {"de", "en", "es", "fr"}


def test_edge_case_texts_and_conflicting_columns(spark, model):
    mixed_language_text = "the dog " * 1000 + "лиса прыгает " * 50_000
    texts = [
        None,
        "",
        "12 + 34 😀",
        "THE DOG",
        "THE DOG",
        "über den Hund",
        mixed_language_text,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts), "score")
    result = identify_language(docs, model)
    assert model.languages == ("de", "en", "ru") and result.columns == [
        *docs.columns[:-1],
        "lang_pred",
        "score",
    ]
    predictions = sorted(result.select("doc_id", "lang_pred", "score").collect())
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "de",
        "ru",
    ]
    assert [row.score > 0.5 for row in predictions] == [False] * 3 + [True] * 4
    plan = get_physical_plan(result.where("score > 0.5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        make_df(spark, [("same", "b"), ("same", "a")], "text string, lang string")
    )
    assert tied_model.predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_df = make_df(spark, [], "text string, lang string")
    assert collect_sorted_rows(
        identify_language(make_documents_df(spark, ["a"]), fit_language_model(empty_df))
    ) == [(0, "a", "und", 0.0)]
    assert identify_language(empty_df, model).count() == 0


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            make_df(spark, LABELLED_TEXTS, "text string, lang string"), max_languages=2
        )
