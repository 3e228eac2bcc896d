"""Evaluate the toxicity and quality models on held-out texts. All insults are synthetic."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from stationlake.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from stationlake.llm.frames import ScratchSpace, select_texts
from stationlake.llm.quality import fit_quality
from stationlake.llm.toxicity import fit_toxicity
from stationlake.llm.toxicity_features import (
    FEATURES,
    INSULTS,
    MAX_OCCURRENCES,
    EVIDENCE_THRESHOLDS,
    Lexicon,
    wilson_lower_bound,
    normalize_words,
    hash_terms,
)
from stationlake.llm.training import sample_labelled_texts
from tests.llm.corpus import (
    roc_auc,
    make_documents,
    rows_with_ids,
    edge_case_rows,
    random_text,
)
from tests.samples import make_df, collect_sorted

LABEL_SCHEMA = "doc_id bigint, toxic int, quality int"
N_TRAINING = 500


def toxic_or_not(dice, label):
    words = random_text(dice, dice.randint(20, 90)).split()
    slurs = [
        f"grolb{dice.choice('aeiou')}{dice.choice('dgkmprst')}"
        for _ in range(3 * label)
    ]
    return " ".join(dice.sample(words + slurs, len(words + slurs)))


def good_or_not(dice, label):
    text = random_text(dice, dice.randint(30, 90)).capitalize() + "."
    low_quality_texts = [
        text.upper(),
        text.replace(" ", " | "),
        f"{text[:20]} " * 9,
        f"{text} buy cheap pills",
    ]
    return text if label else dice.choice(low_quality_texts)


@pytest.fixture(
    scope="module",
    params=[
        (toxic_or_not, fit_toxicity, {"n_trees": 5}),
        (good_or_not, fit_quality, {"metadata": ["n_chars", "key"]}),
    ],
    ids=["toxicity", "quality"],
)
def scored(spark, request):
    generate_text, fit, options = request.param
    rng = random.Random(6)
    true_labels = [int(rng.random() < 0.4) for _ in range(800)]
    rows = [
        *((n, generate_text(rng, label)) for n, label in enumerate(true_labels)),
        *edge_case_rows(),
    ]
    label_rows = [(n, label, label) for n, label in enumerate(true_labels[:N_TRAINING])]
    label_rows += [
        label_rows[0],
        (None, 1, 1),
        (700, None, None),
        (701, 7, 7),
        (-5, 1, 1),
        (10**12, 0, 0),
    ]
    docs_df = make_documents(spark, rows)
    return (
        rows,
        true_labels,
        collect_sorted(
            fit(docs_df, make_df(spark, label_rows, LABEL_SCHEMA), **options).score(
                docs_df
            )
        ),
    )


def test_held_out_predictions_are_accurate_and_calibrated(scored):
    _, true_labels, scores = scored
    held_out = [
        (true_labels[n], *result)
        for n, *result in scores
        if N_TRAINING <= n < len(true_labels)
    ]
    labels, probabilities, predictions = map(np.array, zip(*held_out))
    assert roc_auc(labels, probabilities) > 0.97
    assert (labels == predictions).mean() > 0.9
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_edge_case_rows_get_valid_and_consistent_scores(scored):
    rows, _, scores = scored
    assert [row[0] for row in scores] == sorted(
        doc_id for doc_id, _ in rows_with_ids(rows)
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scores
    )
    assert len(set(scores)) == len(scores) - 1


@pytest.mark.parametrize("fit, unlabelled", [(fit_toxicity, 0), (fit_quality, 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, fit, unlabelled):
    docs_df = make_documents(spark, [(1, "a"), (2, None)])
    empty_labels_df = make_df(spark, [], LABEL_SCHEMA)
    assert (
        collect_sorted(fit(docs_df, empty_labels_df).score(docs_df), "score")
        == [(unlabelled,)] * 2
    )
    single_class_model = fit(docs_df, make_df(spark, [(1, 1, 0)], LABEL_SCHEMA))
    assert (
        collect_sorted(single_class_model.score(docs_df), "score")
        == [(1 - unlabelled,)] * 2
    )
    assert (
        fit(make_documents(spark, []), empty_labels_df)
        .score(make_documents(spark, []))
        .isEmpty()
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_constant_model_round_trips_and_rejects_overwrite(spark, tmp_path, fit):
    model = fit(
        make_documents(spark, [(1, "a")]), make_df(spark, [(1, 1, 0)], LABEL_SCHEMA)
    )
    path = str(tmp_path / "model")
    model.save(spark, path)
    with pytest.raises(FileExistsError):
        type(model)(0.5).save(spark, path)
    assert type(model).load(spark, path) == model


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    texts_df = select_texts(make_documents(spark, [(n, "text") for n in range(60)] * 2))
    labels_df = make_df(spark, [(n, n % 2, 0) for n in range(30, 500)], LABEL_SCHEMA)
    with ScratchSpace(spark) as scratch:
        first, second = (
            collect_sorted(
                sample_labelled_texts(
                    texts_df, labels_df.repartition(n), "toxic", 20, scratch
                )
            )
            for n in (1, 4)
        )
    assert first == second and len(set(first)) == len(first) == 20


def test_toxicity_features_detect_obfuscated_and_targeted_insults():
    texts = ["YOU 1d10t!", "a true i.d.i.o.t said you", "stuuupid", "you", "", None]
    empty = np.zeros(0, np.int64)
    values = Lexicon(empty, empty, empty, INSULTS).features(pa.array(texts))
    features = dict(zip(FEATURES, values.T.tolist(), strict=True))
    assert features["seed_density"] == [1 / 2, 1 / 5, 1, 0, 0, 0]
    assert features["aimed_closeness"] == [1, 1 / 2, 0, 0, 0, 0]
    assert (features["capitals"][0], features["exclamations"][0]) == (0.3, 0.1)
    rates = [
        features[f"{kind}_rate"][:3] for kind in ("stand_in", "separator", "stretch")
    ]
    assert rates == [[3 / 2, 0, 0], [0, 4 / 5, 0], [0, 0, 1]]
    assert not values[-2:].any()


def test_leave_one_out_evidence_excludes_own_repeated_terms():
    texts = pa.array(["grolb " * 50])
    term = hash_terms(normalize_words(texts)[0])[0, :1]
    counts = np.array([MAX_OCCURRENCES])
    lexicon = Lexicon(term, counts, counts, INSULTS)
    feature_index = FEATURES.index("top_evidence")
    assert lexicon.features(texts, labels=np.array([1]))[0, feature_index] == 0
    assert (
        EVIDENCE_THRESHOLDS[1]
        < lexicon.features(texts)[0, feature_index]
        == wilson_lower_bound(MAX_OCCURRENCES, MAX_OCCURRENCES)
        < EVIDENCE_THRESHOLDS[2]
    )


def random_factorization_machine():
    rng = np.random.default_rng(7)
    features = np.concatenate([rng.permutation(9)[:size] for size in (5, 0, 1, 9)])
    rows = SparseRows(features, rng.normal(size=15), np.array([0, 5, 5, 6, 15]))
    parameters = rng.normal(size=(4, 9)) / 2
    return parameters, FactorizationMachine(parameters[0], parameters[1:]), rows


def test_linear_time_score_matches_pairwise_sum():
    _, model, rows = random_factorization_machine()
    pair_weights = model.factors.T @ model.factors
    for probability, (start, end) in zip(
        model.probabilities(rows), pairwise(rows.offsets)
    ):
        row = list(zip(rows.features[start:end], rows.values[start:end]))
        logit = sum(model.weights[i] * x for i, x in row)
        logit += sum(
            pair_weights[i, j] * x * y for (i, x), (j, y) in combinations(row, 2)
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradient_matches_finite_differences():
    parameters, model, rows = random_factorization_machine()
    labels = np.array([1, 0, 0, 1])

    def log_loss():
        return -np.log(np.abs(1 - labels - model.probabilities(rows))).mean()

    gradient = model.gradient(rows, labels)
    initial_loss = log_loss()
    for index in np.ndindex(parameters.shape):
        parameters[index] += 1e-7
        assert (log_loss() - initial_loss) / 1e-7 == pytest.approx(
            gradient[index], abs=1e-5
        )
        parameters[index] -= 1e-7


def test_factorization_machine_learns_xor():
    pairs = np.array([[0, 2], [0, 3], [1, 2], [1, 3]])

    def get_batch(indices):
        size = 2 * len(indices)
        return SparseRows(
            pairs[indices].ravel(), np.ones(size), np.arange(0, size + 1, 2)
        )

    model = fit_factorization_machine(
        get_batch, np.array([0, 1, 1, 0]), 4, rank=2, n_steps=400, penalty=0.01
    )
    assert model.probabilities(get_batch(np.arange(4))) == pytest.approx(
        [0, 1, 1, 0], abs=0.1
    )
