"""Tests for the classification, regression and clustering models, including evaluation on held-out rows."""

import json
import math
import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.ml import PipelineModel

from pulcro.models import subjects as subject_models
from pulcro.models.resolution import (
    FEATURE_COLUMNS,
    fit_resolution_model,
    predict_hours,
)
from pulcro.models.subjects import (
    CategoryModel,
    cluster_subjects,
    find_stop_words,
    fit_category_model,
    predict_category,
)
from pulcro.plans.tickets import get_current_tickets
from pulcro.queries import learning
from pulcro.session import checkpoint
from pulcro.settings import BROADCAST_BYTES, ROWS_PER_SALT
from pulcro.sources.tables import read_table
from tests.helpers import (
    assert_rows,
    load,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

CUT_OFF = datetime(2025, 7, 1)


@pytest.fixture(scope="module")
def raw(data_dir):
    return load(data_dir, "ticket_rows")


@pytest.fixture(scope="module")
def tickets(spark, data_dir):
    return (
        get_current_tickets(read_table(spark, data_dir, "ticket_rows"), timestamps=True)
        .toArrow()
        .to_pylist()
    )


def saved_score(output_dir):
    [line] = [
        line
        for path in output_dir.glob("score/*/*.json")
        for line in path.read_text().splitlines()
    ]
    [score] = json.loads(line).values()
    return score


def test_predict_ticket_category(spark, data_dir, tickets, tmp_path):
    before_cutoff = [ticket for ticket in tickets if ticket["exported_at"] < CUT_OFF]
    train_labels = {
        t["id"]: t["categoria_principal"]
        for t in before_cutoff
        if t["categoria_principal"]
    }
    majority_class = statistics.mode(train_labels.values())
    results = collect_sorted_rows(
        learning.predict_ticket_category(spark, data_dir, str(tmp_path))
    )
    test_labels = {
        t["id"]: t["categoria_principal"] or None
        for t in tickets
        if t["id"] not in train_labels
    }
    assert {ticket_id: label for ticket_id, label, _ in results} == test_labels
    assert {predicted for *_, predicted in results} <= set(train_labels.values())

    accuracy = statistics.mean(
        label == predicted for _, label, predicted in results if label
    )
    assert (
        accuracy
        >= statistics.mean(label == majority_class for _, label, _ in results if label)
        + 0.3
    )
    assert saved_score(tmp_path) == pytest.approx(accuracy)
    blank_subjects_df = spark.createDataFrame([(None,), ("",)], "asunto string")
    saved_model = CategoryModel.load(spark, f"{tmp_path}/model")
    assert_rows(
        predict_category(saved_model, blank_subjects_df),
        [(None, majority_class), ("", majority_class)],
    )


def test_predict_resolution_time(spark, data_dir, tickets, tmp_path):
    def get_hours(ticket):
        start = ticket["fecha_creacion"]
        end = ticket["fecha_solucion"]
        return (
            (end - start).total_seconds() / 3600
            if start and end and start <= end
            else None
        )

    train_labels = {
        t["id"]: get_hours(t)
        for t in tickets
        if get_hours(t) is not None and t["exported_at"] < CUT_OFF
    }
    predictions_df = learning.predict_resolution_time(spark, data_dir, str(tmp_path))
    assert_rows(
        predictions_df.drop("predicted_hours"),
        [(t["id"], get_hours(t)) for t in tickets if t["id"] not in train_labels],
    )

    log_pairs = [
        (math.log1p(label), math.log1p(predicted))
        for _, label, predicted in collect_sorted_rows(predictions_df)
        if label is not None
    ]
    log_median = math.log1p(statistics.median(train_labels.values()))
    log_mae = statistics.mean(abs(label - predicted) for label, predicted in log_pairs)
    assert log_mae <= 0.85 * statistics.mean(
        abs(label - log_median) for label, _ in log_pairs
    )
    assert saved_score(tmp_path) == pytest.approx(log_mae)
    unseen_df = spark.range(1).selectExpr(
        "'nunca visto' AS asunto",
        *(f"string(NULL) AS {name}" for name in FEATURE_COLUMNS),
    )
    assert (
        0
        <= predict_hours(PipelineModel.load(f"{tmp_path}/model"), unseen_df)
        .first()
        .predicted_hours
        < math.inf
    )


def test_clustering_recovers_held_out_labels(spark, tickets):
    labelled = sorted(
        (t["id"], t["asunto"], t["categoria_principal"])
        for t in tickets
        if t["categoria_principal"]
    )
    train_rows, test_rows = (
        [row[1:] for row in labelled[offset::2]] for offset in (0, 1)
    )
    stop_words_df = find_stop_words(
        spark.createDataFrame(train_rows, "asunto string, known_category string")
    )
    clustered_df = cluster_subjects(
        spark.createDataFrame(test_rows, "asunto string, truth string"), stop_words_df
    )
    counts_by_cluster = defaultdict(Counter)
    for _, category, cluster_id, _ in collect_sorted_rows(clustered_df):
        counts_by_cluster[cluster_id][category] += 1
    purity = sum(max(counts.values()) for counts in counts_by_cluster.values()) / len(
        test_rows
    )
    assert (
        purity
        >= max(Counter(category for _, category in test_rows).values()) / len(test_rows)
        + 0.25
    )


def number_to_word(number):
    return "q" + str(number).translate(str.maketrans("0123456789", "abcdefghij"))


def test_category_model_handles_high_cardinality_labels(spark):
    rows = [(f"problema con {number_to_word(n)}", f"category {n}") for n in range(600)]
    model = fit_category_model(
        spark.createDataFrame(rows * 2, "asunto string, known_category string")
    )
    assert_rows(
        predict_category(
            model, spark.createDataFrame([row[:1] for row in rows], "asunto string")
        ),
        rows,
    )


def predict_reference_categories(train_rows, subjects):
    def extract_terms(subject):
        return {*subject.split(), *map(" ".join, pairwise(subject.split()))}

    category_counts = Counter(category for _, category in train_rows)
    term_counts = defaultdict(Counter)
    for subject, category in train_rows:
        term_counts[category].update(extract_terms(subject))
    vocabulary = set().union(*term_counts.values())

    def compute_loss(known_terms, category):
        smoothed_total = term_counts[category].total() + 0.1 * len(vocabulary)
        probs = [
            category_counts[category] / len(train_rows),
            *(
                (term_counts[category][term] + 0.1) / smoothed_total
                for term in known_terms
            ),
        ]
        return -round(math.fsum(map(math.log, probs)), 9), category

    for subject in subjects:
        known_terms = extract_terms(subject) & vocabulary
        losses = [
            compute_loss(known_terms, category)
            for category in category_counts
            if known_terms & term_counts[category].keys()
        ]
        yield subject, (
            min(losses)[1] if losses else category_counts.most_common(1)[0][0]
        )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_predicted_categories_match_reference_naive_bayes(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    configure(ROWS_PER_SALT.key, 500)
    rng = random.Random(5)

    def generate_subject():
        return " ".join(
            number_to_word(int(400 ** rng.random()))
            for _ in range(rng.choice([1, 2, 4, 12]))
        )

    train_rows = [
        (
            generate_subject(),
            f"category {n % 3 if n < 3001 else int(300 ** rng.random()) + 2}",
        )
        for n in range(3600)
    ]
    subjects = (
        [generate_subject() for _ in range(300)]
        + [text for text, _ in train_rows[-100:]]
        + ["", "nunca visto"]
    )
    expected = list(predict_reference_categories(train_rows, subjects))
    assert len({category for _, category in expected}) > 20
    model = fit_category_model(
        spark.createDataFrame(train_rows, "asunto string, known_category string")
    )
    assert_rows(
        predict_category(model, spark.createDataFrame(zip(subjects), "asunto string")),
        expected,
    )


def test_prunes_rare_categories_that_cannot_score_highest(spark, monkeypatch):
    score_dfs = []
    original_scores = subject_models._scores
    monkeypatch.setattr(
        subject_models,
        "_scores",
        lambda *args: score_dfs.append(original_scores(*args)) or score_dfs[-1],
    )
    train_rows = [("sin red", "redes")] * 1000 + [
        ("sin red", f"redes {n}") for n in range(300)
    ]
    model = fit_category_model(
        spark.createDataFrame(train_rows, "asunto string, known_category string")
    )
    assert_rows(
        predict_category(model, spark.sql("SELECT 'sin red' AS asunto")),
        [("sin red", "redes")],
    )
    assert {row.category for df in score_dfs for row in df.collect()} == {"redes", None}


def test_fit_tokenizes_long_subject_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        subject_models,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    train_rows = [(" ".join(map(number_to_word, range(1000))), "redes")]
    model = fit_category_model(
        spark.createDataFrame(train_rows, "asunto string, known_category string")
    )
    assert model.evidence.where("term <> ''").count() == 1999
    assert sum(plan.count("regexp_extract_all") for plan in plans) == 1


def test_resolution_model_handles_high_cardinality_help_desks(spark):
    null_columns = [
        f"string(NULL) AS {name}" for name in ("asunto", *FEATURE_COLUMNS[1:])
    ]
    ids_df = spark.range(12_000)
    train_df = ids_df.selectExpr(
        "string(id % 4000) AS mesa_de_ayuda",
        "expm1(id % 5) AS known_hours",
        *null_columns,
    )
    predictions_df = predict_hours(fit_resolution_model(train_df), train_df)
    log_mae, baseline_log_mae = predictions_df.selectExpr(
        "avg(abs(log1p(known_hours) - log1p(predicted_hours)))",
        "avg(abs(log1p(known_hours) - 2))",
    ).first()
    assert log_mae < 0.7 * baseline_log_mae


def test_every_subject_with_a_content_word_is_clustered(spark):
    subjects = [
        f"{number_to_word(n)} de {number_to_word(n // 2 + 10_000)}" for n in range(5000)
    ] + ["de la", "hola 12", None]
    stop_words_df = spark.createDataFrame(
        [("hola",), *((number_to_word(n),) for n in range(4500))], "word string"
    )
    clustered = cluster_subjects(
        spark.createDataFrame(zip(subjects), "asunto string"), stop_words_df, clusters=5
    ).collect()
    assert len(clustered) == len(subjects)
    assert {row.asunto for row in clustered if not row.proposed_category} == {
        "de la",
        "hola 12",
        None,
    }


def test_cluster_ticket_subjects(spark, data_dir, tickets):
    results = collect_sorted_rows(learning.cluster_ticket_subjects(spark, data_dir))
    assert sorted(row[0] for row in results) == sorted(
        t["id"] for t in tickets if not t["categoria_principal"]
    )
    sizes = Counter(cluster_id for _, _, cluster_id, _, _ in results if cluster_id)
    assert len(sizes) > 5 and all(
        size == sizes[cluster_id] and name
        for _, _, cluster_id, name, size in results
        if cluster_id
    )


def test_models_handle_single_row_and_empty_training_sets(spark, data_dir, tmp_path):
    resolved_fields = {
        "fecha_de_creacion": "2025-01-01",
        "fecha_de_solucion": "2025-01-02",
        "categoria": "TI>Redes",
    }
    rows = [
        {
            "export_id": 1,
            "row_no": 1,
            "exported_at": CUT_OFF,
            "id": "new",
            "asunto": "sin red",
        },
        {
            "export_id": 1,
            "row_no": 2,
            "exported_at": datetime(2025, 1, 3),
            "id": "old",
            **resolved_fields,
        },
    ]
    notes = [
        {"note_id": 1, "body": ""},
        {"note_id": 2, "posted_at": datetime(2025, 1, 3), "body": "hello"},
    ]

    single_train_row_dir = write_tables(
        tmp_path / "one", data_dir, ticket_rows=rows, ticket_notes=notes
    )
    assert_rows(
        learning.predict_ticket_category(spark, single_train_row_dir),
        [("new", None, "redes")],
    )
    assert_rows(
        learning.predict_resolution_time(spark, single_train_row_dir),
        [("new", None, 24.0)],
    )
    assert_rows(
        learning.learn_token_estimator(spark, single_train_row_dir), [(1, 0, 0.0)]
    )
    assert_rows(
        learning.cluster_ticket_subjects(spark, single_train_row_dir),
        [("new", "sin red", 1, "red", 1)],
    )

    no_train_rows_dir = write_tables(
        tmp_path / "none", data_dir, ticket_rows=rows[:1], ticket_notes=notes[:1]
    )
    assert_rows(
        learning.predict_ticket_category(spark, no_train_rows_dir),
        [("new", None, None)],
    )
    assert_rows(
        learning.predict_resolution_time(spark, no_train_rows_dir),
        [("new", None, None)],
    )
    assert_rows(learning.learn_token_estimator(spark, no_train_rows_dir), [])
