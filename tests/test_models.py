from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when

from surebook.lapse.experience import get_exposed_policies
from surebook.models import clusters, factors, prediction, queries
from surebook.models.lapse_model import LapseModel, boosted_trees, logistic
from surebook.models.sql import CLUSTERED_POINTS, OUTCOMES_AND_TERMS, POPULATION_SIZES
from surebook.operators.fitting import fit_multiplicative_rates
from surebook.policy.gold import enrich
from surebook.sources.stores import PathTable
from surebook.sources.tables import read_table, read_tables
from tests.comparing import run_sql, fetch_sql_rows
from tests.support import (
    executed_plans,
    extract,
    create_df,
    is_within_sampling_error,
    collect_sorted,
)


def sql_to_matrix(sql: str, data_dir: str) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy() for column in run_sql(sql, data_dir).columns]
    ).astype(float)


def auc(rows: list) -> float:
    """Return the AUC: the fraction of (lapsed, retained) pairs ranked correctly, counting ties as half."""
    lapsed, retained = (
        np.array([row.lapse_probability for row in rows if row.is_lapsed == label])
        for label in (1, 0)
    )
    return (np.sign(lapsed[:, None] - retained).mean() + 1) / 2


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_factor_fit_is_multiplicative_and_matches_marginal_totals(spark, request, data):
    cells = queries.lapse_factor_fit(spark, request.getfixturevalue(data)).collect()
    levels = {(position, cell[position]) for cell in cells for position in range(3)}
    design = np.array(
        [[cell[position] == level for position, level in levels] for cell in cells],
        dtype=float,
    )
    eligible, lapsed, rates = np.array([cell[3:] for cell in cells]).T
    assert design.T @ (eligible * rates) == pytest.approx(
        design.T @ lapsed, rel=1e-4, abs=0.01
    )
    log_rates = np.log(rates[rates > 0])
    assert design[rates > 0] @ np.linalg.lstsq(design[rates > 0], log_rates)[
        0
    ] == pytest.approx(log_rates, abs=1e-8)


def test_fit_recovers_exact_multiplicative_rates(spark):
    counts = [
        ("a", 1, 10, 100),
        ("a", 2, 40, 200),
        (None, 1, 60, 300),
        (None, 2, 200, 500),
        ("z", 1, 0, 9),
    ]
    cells = create_df(
        spark, "product string, band int, events int, exposure int", counts
    )
    fitted = fit_multiplicative_rates(cells, ["product", "band"], "events", "exposure")
    assert [row[-1] for row in collect_sorted(fitted)] == pytest.approx(
        [0.2, 0.4, 0.1, 0.2, 0.0], abs=1e-3
    )
    assert fit_multiplicative_rates(
        cells.limit(0), ["product", "band"], "events", "exposure"
    ).isEmpty()


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_odds_ratios_minimise_penalised_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    matrix = sql_to_matrix(OUTCOMES_AND_TERMS, data_dir)
    result = queries.lapse_odds_ratios(spark, data_dir).collect()
    lapsed = matrix[:, 0]
    features = matrix[:, 1:]
    coefficients = np.log([row.odds_ratio for row in result])
    gradient = features.T @ (1 / (1 + np.exp(-features @ coefficients)) - lapsed) + [
        0,
        *coefficients[1:],
    ]
    assert np.abs(gradient).max() < 1e-7
    assert {row.records for row in result} == {len(matrix)}


def test_odds_ratios_are_empty_for_single_class_input(spark):
    assert factors.fit_odds_ratios(extract(spark, {}, {"age": 30})).isEmpty()


@pytest.mark.parametrize(
    "query", [queries.lapse_model_logistic, queries.lapse_model_boosted]
)
def test_holdout_split_and_auc(spark, large_data, query):
    scored = query(spark, large_data).collect()
    split_counts = Counter(
        split for _, split in {(row.policy_id, row.split) for row in scored}
    )
    assert len(scored) == fetch_sql_rows(POPULATION_SIZES, large_data)[0]["eligible"]
    assert split_counts.total() == len({row.policy_id for row in scored})
    assert is_within_sampling_error(split_counts["test"], split_counts.total(), 0.2)
    assert auc([row for row in scored if row.split == "test"]) >= 0.8


@pytest.mark.parametrize(
    ("query", "population"),
    [(queries.lapse_model_boosted, "eligible"), (queries.lapse_risk_scoring, "active")],
)
def test_all_edge_case_records_are_scored(spark, awkward_data, query, population):
    scores = dict(
        collect_sorted(query(spark, awkward_data), "row_key", "lapse_probability")
    )
    assert len(scores) == fetch_sql_rows(POPULATION_SIZES, awkward_data)[0][population]
    assert all(0 <= score <= 1 for score in scores.values())


def test_cross_validation_does_not_leak_policies_across_folds(spark):
    # Only one policy lapsed, so the model that holds it out has no positive training examples.
    records = [{"policy_id": f"POL-{i}", "age": 20 + i} for i in range(30)]
    records += [{"policy_id": "", "policy_status": "Lapsed", "age": None}] * 6
    scored = prediction.cross_validate(extract(spark, *records), logistic())
    assert (
        collect_sorted(scored.filter("is_lapsed"), "lapse_probability") == [(0.0,)] * 6
    )
    assert scored.count() == len(records)
    assert not scored.filter("lapse_probability > 0").isEmpty()


def varied_book(spark):
    """Return 60 synthetic policies, a third of which are lapsed."""
    pairs = enumerate(["Lapsed", "Active", "Active"] * 20, start=20)
    return extract(
        spark,
        *(
            {"policy_id": f"POL-{age}", "age": age, "policy_status": status}
            for age, status in pairs
        ),
    )


def test_cross_validation_encodes_features_once(spark):
    with executed_plans(spark) as plans:
        prediction.cross_validate(varied_book(spark), logistic().setMaxIter(2))
    assert sum("age_term" in plan for plan in plans) == 1


def test_folds_exceeding_cache_limit_are_fitted_sequentially_with_same_scores(
    spark, monkeypatch
):
    records = varied_book(spark)
    classifier = logistic().setMaxIter(2)
    original_fit, events = LapseModel.fit, []

    def spy_fit(*args, **kwargs):
        events.append("start")
        model = original_fit(*args, **kwargs)
        events.append("end")
        return model

    monkeypatch.setattr(LapseModel, "fit", spy_fit)
    monkeypatch.setattr(prediction, "_FEWEST_ROWS_PER_TASK", 0)
    monkeypatch.setattr(prediction, "_CACHED_ROWS_PER_CORE", 0)
    scored = prediction.cross_validate(records, classifier)
    assert events == ["start", "end"] * prediction.FOLDS
    assert collect_sorted(scored, "row_key") == collect_sorted(records, "row_key")

    scores = dict(
        collect_sorted(scored.filter("fold = 1"), "row_key", "lapse_probability")
    )
    is_holdout = col("row_key").isin(list(scores))
    expected = original_fit(enrich(records).filter(~is_holdout), classifier).score(
        enrich(records).filter(is_holdout)
    )
    assert len(set(scores.values())) > 1
    assert scores == pytest.approx(
        dict(collect_sorted(expected, "row_key", "lapse_probability")), abs=1e-9
    )


def test_holdout_labels_and_arrears_do_not_affect_scores(spark, awkward_data, tmp_path):
    records = read_table(spark, awkward_data, "policyholders")
    baseline = prediction.train_and_score(
        records, logistic(), str(tmp_path / "first")
    ).collect()
    is_holdout = col("row_key").isin(
        [row.row_key for row in baseline if row.split == "test"]
    )
    modified = records.withColumns(
        {
            "policy_status": when(is_holdout, "Lapsed").otherwise(col("policy_status")),
            "months_in_arrears": lit(9),
        }
    )
    rescored = prediction.train_and_score(
        modified, logistic(), str(tmp_path / "second")
    )
    scores = {row.row_key: row.lapse_probability for row in baseline}
    assert all(0 <= score <= 1 for score in scores.values())
    assert dict(
        collect_sorted(rescored, "row_key", "lapse_probability")
    ) == pytest.approx(scores, abs=1e-9)
    reloaded = LapseModel.load(str(tmp_path / "first")).score(enrich(records)).collect()
    assert (
        scores.items()
        <= {row.row_key: row.lapse_probability for row in reloaded}.items()
    )


@pytest.mark.parametrize(
    ("statuses", "score"), [([], 0.0), (["Active"] * 3, 0.0), (["Lapsed"] * 3, 1.0)]
)
def test_single_class_training_data_gives_constant_score(spark, statuses, score):
    train_df = enrich(
        extract(spark, *({"policy_status": status} for status in statuses))
    )
    scored = LapseModel.fit(train_df, boosted_trees()).score(
        enrich(extract(spark, {}, {"age": None}))
    )
    assert collect_sorted(scored, "lapse_probability") == [(score,), (score,)]


def test_fold_metrics_and_calibration_deciles(spark):
    rows = [
        (key, 0, key in (0, 2, 3, 9), [0.75, 0.5, 0.25][key // 5]) for key in range(15)
    ]
    scored = create_df(
        spark,
        "row_key bigint, fold int, is_lapsed boolean, lapse_probability double",
        rows,
    )
    metrics = prediction.evaluate_folds(scored).first()
    assert metrics.auc == pytest.approx(auc(scored.collect()))
    assert metrics.log_loss == pytest.approx(
        -np.mean([np.log(p if lapsed else 1 - p) for _, _, lapsed, p in rows])
    )
    deciles = prediction.calibration_by_decile(scored).collect()
    assert [row.records for row in deciles] == [2, 1] * 5
    assert [row.lapses for row in deciles] == [1, 1, 1, 0, 0, 0, 1, 0, 0, 0]
    assert deciles[1].lift == pytest.approx(15 / 4)


def test_auc_distinguishes_nearly_equal_scores(spark):
    rows = [
        (key % 2, key >= 800, 0.5 + (1 - 2 * (key % 2)) * key * 1e-12)
        for key in range(1000)
    ]
    scored = create_df(
        spark, "fold int, is_lapsed boolean, lapse_probability double", rows
    )
    assert collect_sorted(
        prediction.evaluate_folds(scored), "fold", "records", "auc"
    ) == [(0, 500, 1.0), (1, 500, 0.0)]


@pytest.mark.parametrize("classifier", [logistic, boosted_trees])
def test_model_learns_rare_category(spark, classifier):
    rare = {"policy_type": "Endowment", "policy_status": "Lapsed"}
    common = [{}] * 49 + [{"policy_status": "Lapsed"}]
    model = LapseModel.fit(
        enrich(extract(spark, *[rare] * 60, *common * 300)), classifier()
    )
    (_, p_common), (_, p_rare) = collect_sorted(
        model.score(enrich(extract(spark, {}, rare))), "row_key", "lapse_probability"
    )
    assert p_common < 0.1 < 0.5 < p_rare


def test_cross_validated_model_calibration_and_top_decile_lift(spark, medium_data):
    deciles = queries.lapse_model_validation(spark, medium_data).collect()
    record_count, lapse_count, _ = sql_to_matrix(POPULATION_SIZES, medium_data)[0]
    assert (
        sum(row.records for row in deciles),
        sum(row.lapses for row in deciles),
    ) == (record_count, lapse_count)
    assert sum(row.records * row.mean_score for row in deciles) == pytest.approx(
        lapse_count, rel=0.15
    )
    assert deciles[0].lift >= 2.8


def test_active_policies_are_ranked_by_lapse_risk(spark, medium_data):
    prior, current = read_tables(
        spark, medium_data, "prior_policyholders", "policyholders"
    )
    scores = queries.lapse_risk_scoring(spark, medium_data).join(
        current.drop("policy_id"), "row_key"
    )
    ranked = sorted(
        scores.collect(), key=lambda row: (-row.lapse_probability, row.row_key)
    )
    active_count = fetch_sql_rows(POPULATION_SIZES, medium_data)[0]["active"]
    assert [row.risk_rank for row in ranked] == list(range(1, active_count + 1))

    def get_mean_score(condition: str) -> float:
        return scores.filter(condition).agg(avg("lapse_probability")).first()[0]

    prior_year_rate = (
        get_exposed_policies(prior, current, [])
        .selectExpr("avg(int(is_lapsed))")
        .first()[0]
    )
    assert get_mean_score("true") == pytest.approx(prior_year_rate, rel=0.5)
    assert get_mean_score("distribution_channel = 'Online'") > get_mean_score(
        "distribution_channel = 'IFA'"
    )
    assert get_mean_score("year(policy_start_date) >= 2020") >= 2 * get_mean_score(
        "year(policy_start_date) < 2010"
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_records_are_assigned_to_nearest_centroid_with_low_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points = sql_to_matrix(CLUSTERED_POINTS, data_dir)
    assignments = collect_sorted(queries.model_point_clusters(spark, data_dir))
    assigned_centroids = np.array([row[2:] for row in assignments])
    centroids = np.unique(assigned_centroids, axis=0)
    assigned_sq_distances = (
        ((points - assigned_centroids) / points.std(axis=0)) ** 2
    ).sum(axis=1)
    all_sq_distances = (((points[:, None] - centroids) / points.std(axis=0)) ** 2).sum(
        axis=2
    )
    assert (
        len(centroids)
        == len({row[1:] for row in assignments})
        == len({row[1] for row in assignments})
        <= 50
    )
    assert assigned_sq_distances == pytest.approx(
        all_sq_distances.min(axis=1), abs=1e-9
    )
    assert assigned_sq_distances.mean() <= 0.36


def test_stored_model_points_for_identical_records_and_empty_input(spark, tmp_path):
    table = PathTable(str(tmp_path / "points"))
    clusters.compress_book(extract(spark, {}, {}, {"age": None}), table)
    assert collect_sorted(
        table.read(spark), "centre_age", "policy_count", "total_sum_assured"
    ) == [(47.0, 2, 240000)]
    clusters.compress_book(extract(spark), table)
    assert table.read(spark).isEmpty()
