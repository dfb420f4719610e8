import numpy as np
import pytest
from stargauge.models.bias import BiasModel, fit_bias_model, model_table
from stargauge.models.terms import FOUR_TERMS, ITEM, USER, WEEK, YEAR, Term
from stargauge.plans import effects, evaluation
from stargauge.sources.tables import create_local_dataframe
from tests import brute_force
from tests.support import assert_rows, interrupt_commit, collect_sorted_rows

SCHEMA = "item_id BIGINT, user_id BIGINT, release_year INT, week STRING, rating INT"
TRAIN = [
    (1, 1, 1995, "A", 5),
    (2, 1, 1995, "B", 3),
    (1, 2, 1995, "A", 4),
    (3, 2, 2000, "B", 2),
    (2, 3, 1995, "B", 1),
    (3, 3, 2000, "A", 3),
]
TEST = [(3, 1, 2000, "A", 4), (2, 2, 1995, "B", 2), (1, 3, 1995, "B", 4)]

# Hand-computed from TRAIN for each shrinkage value: each term's effects by key, and the test error after adding it.
EXPECTED_EFFECTS = {
    0: [
        [3 / 2, -1, -1 / 2],
        [3 / 4, -1 / 2, -1 / 4],
        [-3 / 16, 3 / 8],
        [1 / 6, -1 / 6],
    ],
    1: [
        [1, -2 / 3, -1 / 3],
        [5 / 9, -2 / 9, -1 / 3],
        [-2 / 45, 2 / 27],
        [91 / 270, -89 / 270],
    ],
}
EXPECTED_ERRORS = {
    0: [0.912871, 0.540062, 0.453574, 0.511160],
    1: [0.793492, 0.492746, 0.462731, 0.484431],
}


@pytest.fixture
def train(spark):
    return create_local_dataframe(spark, TRAIN, SCHEMA)


@pytest.fixture
def holdout(spark):
    return create_local_dataframe(spark, TEST, SCHEMA)


def test_marking_terms_as_coarse_does_not_change_effects(train):
    terms = [WEEK, ITEM, YEAR, USER]
    fine_terms, coarse_terms = (
        [Term(term.name, term.key, is_coarse) for term in terms]
        for is_coarse in (False, True)
    )
    assert_rows(
        fit_bias_model(train, coarse_terms).listing("string"),
        collect_sorted_rows(fit_bias_model(train, fine_terms).listing("string")),
    )


@pytest.mark.parametrize("terms", [(), FOUR_TERMS], ids=["mean", "four"])
def test_saved_model_survives_interrupted_overwrite(
    spark, train, holdout, tmp_path, terms
):
    path = str(tmp_path / "model")
    model = fit_bias_model(train, terms, 1.0)
    model.save(path)
    with interrupt_commit(tmp_path / "model"):
        fit_bias_model(holdout, [ITEM]).save(path)
    loaded = BiasModel.load(spark, path)
    assert (loaded.mu, loaded.n, loaded.lam, loaded.terms) == (3, 6, 1, terms)
    assert_rows(loaded.predict(holdout), collect_sorted_rows(model.predict(holdout)))


def test_backfit_rounds_match_reference(spark, awkward_dir):
    model = brute_force.ReferenceBiasModel(brute_force.load(awkward_dir))
    holdout = model.known(brute_force.load(awkward_dir, "probe_ratings"))
    expected = [
        (round_number, model.fit_round().rmse(model.rows), model.rmse(holdout))
        for round_number in range(1, 11)
    ]
    assert_rows(evaluation.backfit_rounds(spark, awkward_dir), expected)


def test_interrupted_joint_fit_resumes_and_converges_to_ridge_solution(
    spark, awkward_dir, tmp_path
):
    with interrupt_commit(tmp_path / "model", after=2):
        effects.converged_effects(spark, awkward_dir, str(tmp_path))
    assert not model_table(spark, str(tmp_path / "model")).properties["converged"]
    result = collect_sorted_rows(
        effects.converged_effects(spark, awkward_dir, str(tmp_path))
    )
    commits = sorted((tmp_path / "model").glob("_commit*"))
    assert_rows(effects.converged_effects(spark, awkward_dir, str(tmp_path)), result)
    assert sorted((tmp_path / "model").glob("_commit*")) == commits

    model = brute_force.ReferenceBiasModel(brute_force.load(awkward_dir))
    assert len(result) == sum(map(len, model.effects.values()))
    for term, key, _, effect in result:
        model.effects[term][key] = effect
    for term, term_effects in model.effects.items():
        assert (
            max(
                abs(optimal_effect - term_effects[key])
                for key, optimal_effect in model.best_effects(term).items()
            )
            <= 0.005
        )

    design_matrix = np.array(
        [[getattr(row, term) == key for term, key, *_ in result] for row in model.rows],
        dtype=float,
    )
    centered_ratings = np.array([row.rating for row in model.rows]) - model.mu
    ridge_solution = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(len(result)),
        design_matrix.T @ centered_ratings,
    )
    assert np.abs(ridge_solution - [effect for *_, effect in result]).max() < 0.02


def test_blend_weights_match_least_squares(spark, awkward_dir):
    model = brute_force.ReferenceBiasModel(brute_force.load(awkward_dir)).fit_round()
    holdout = model.known(brute_force.load(awkward_dir, "probe_ratings"))
    design_matrix = np.array([[1, *model.parts(row)] for row in holdout])
    ratings = [row.rating for row in holdout]
    weights, (sum_squared_errors,), *_ = np.linalg.lstsq(design_matrix, ratings)
    expected = (*weights, len(holdout), np.sqrt(sum_squared_errors / len(holdout)))
    assert_rows(evaluation.effect_blend_weights(spark, awkward_dir), [expected])


def test_bootstrap_intervals_match_normal_approximation_and_are_reproducible(
    spark, strained_spark, awkward_dir
):
    model = brute_force.ReferenceBiasModel(
        brute_force.load(awkward_dir), terms=("item", "user")
    ).fit_round()
    holdout = model.known(brute_force.load(awkward_dir, "probe_ratings"))
    result = collect_sorted_rows(
        evaluation.rmse_confidence_interval(spark, awkward_dir)
    )
    assert [row[:2] for row in result] == [
        (n_terms, len(holdout)) for n_terms in range(3)
    ]
    for n_terms, n, rmse, lower, upper in result:
        squared_errors = np.array(
            [
                (row.rating - model.mu - sum(model.parts(row)[:n_terms])) ** 2
                for row in holdout
            ]
        )
        std_error = squared_errors.std() / (2 * rmse * np.sqrt(n))
        assert rmse == pytest.approx(np.sqrt(squared_errors.mean()), abs=1e-12)
        assert (
            abs(lower - (rmse - 1.96 * std_error)) < std_error
            and abs(upper - (rmse + 1.96 * std_error)) < std_error
        )
    assert_rows(
        evaluation.rmse_confidence_interval(strained_spark, awkward_dir), result
    )
