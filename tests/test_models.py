"""Test the models against simulated ground truth and brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from exprlake.analysis import count_model, profiles
from exprlake.analysis.batch_effects import remove_batch_effects
from exprlake.analysis.clustering import cluster_profiles
from exprlake.analysis.imputation import impute_counts
from exprlake.analysis.neighbours import find_similar_samples
from exprlake.queries import models
from exprlake.queries.inputs import read_facts
from exprlake.sources.tables import CELL_KEY, SAMPLE_KEY, Star
from tests.builders import at, facts, sorted_rows, table

GENES = 120
CHANGED_GENES = 12
TRUE_LOG2_CHANGE = 2
TRUE_DISPERSION = 0.05
PROFILE_SCHEMA = "run_id string, sample_id string, profile array<double>"


@pytest.fixture(scope="module")
def study(spark) -> Star:
    """Simulate six runs with cell type, status, depth, run and flowcell effects, plus edge cases."""
    rng = np.random.default_rng(6)
    baseline = rng.normal(6.5, 1.5, GENES)
    cell_type_effects = rng.normal(0, 0.8, (3, GENES))
    treatment_effect = np.zeros(GENES)
    treatment_effect[-CHANGED_GENES:] = TRUE_LOG2_CHANGE * np.resize(
        [1, -1], CHANGED_GENES
    )
    runs, samples, fact_rows = [], [], []
    for run in map("run{}".format, range(6)):
        runs.append((run, f"dataset of {run}", "1", "c", "s", at(0)))
        batch_effects = rng.normal(0, 0.6, GENES) + rng.normal(0, 0.1, (2, GENES))
        for i in range(24):
            cell_type = i % 3
            treated = i // 3 % 2
            flowcell = i // 12
            name, labels = f"s{i:02}", (
                f"type{cell_type}",
                ("control", "treated")[treated],
            )
            samples.append((run, name, "f", *labels, ".".join(labels)))
            depth = rng.normal(0, 0.8)
            log2_mean = (
                baseline
                + cell_type_effects[cell_type]
                + treated * treatment_effect
                + batch_effects[flowcell]
                + depth
            )
            noise = rng.gamma(1 / TRUE_DISPERSION, TRUE_DISPERSION, GENES)
            counts = rng.poisson(2**log2_mean * noise)
            library = f"{name}_fc{flowcell}_bar_lane_read"
            fact_rows += [
                (run, gene, name, library, int(n), at(0))
                for gene, n in enumerate(counts)
            ]

    edge_cases = [
        (None, "s00", 7),
        (3, None, 7),
        (3, "s00", -2),
        (3, "s00", None),
        (0, "zero", 0),
        (999, "s01", 0),
    ]
    fact_rows += [
        ("run0", gene, name, None, n, at(1)) for gene, name, n in edge_cases
    ] + fact_rows[:50]
    fact_rows += [("unlisted", gene, "x", "x", 5, at(0)) for gene in range(GENES)]
    samples += [
        ("run0", "s00", None, "nan", None, None),
        ("run0", None, "f", "type0", "", "type0."),
    ]
    return Star(
        table(spark, "dim_run", runs),
        table(spark, "dim_gene", []),
        table(spark, "dim_sample", samples),
        table(spark, "fact_expression", fact_rows),
    )


@pytest.fixture(scope="module")
def counts(study) -> pd.Series:
    valid_df = (
        study.facts.select(*CELL_KEY, "expression_value")
        .dropna()
        .where("expression_value >= 0")
    )
    return valid_df.toPandas().groupby(list(CELL_KEY)).expression_value.max()


@pytest.fixture(scope="module")
def points(counts) -> pd.DataFrame:
    """Compute reference sample profiles in pandas."""
    wide = counts.unstack("gene_id")
    most_measured_genes = (
        wide.count().sort_values(ascending=False, kind="stable").index[:40]
    )
    wide = wide[sorted(most_measured_genes)].fillna(0)
    return np.log2(1 + 1e6 * wide.div(wide.sum(axis=1), axis=0)).dropna()


@pytest.fixture(scope="module")
def profiled(study):
    return profiles.build_sample_profiles(study.facts)


def _index_by_sample(df) -> pd.DataFrame:
    return df.toPandas().set_index(list(SAMPLE_KEY)).sort_index()


def test_principal_components_match_svd(profiled, points):
    centred = (points - points.mean()).to_numpy()
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    actual = _index_by_sample(profiles.compute_principal_components(profiled))
    for name, singular_value, axis in zip(("pc1", "pc2"), singular_values, axes):
        np.testing.assert_allclose(
            actual[name], centred @ axis * np.sign(max(axis, key=abs)), atol=1e-8
        )
        np.testing.assert_allclose(
            actual[f"{name}_share"], singular_value**2 / (singular_values**2).sum()
        )


def test_identical_profiles_have_null_components_and_one_cluster(spark):
    fact_rows = [
        ("r", gene, f"s{depth}", depth * (gene + 1))
        for gene in range(3)
        for depth in (1, 3, 7)
    ]
    identical_df = profiles.build_sample_profiles(facts(spark, fact_rows))
    assert {
        row[2:]
        for row in sorted_rows(profiles.compute_principal_components(identical_df))
    } == {(None,) * 4}
    assert [row[2:] for row in sorted_rows(cluster_profiles(identical_df))] == [
        (0, pytest.approx(0))
    ] * 3
    assert find_similar_samples(identical_df).isEmpty()


def test_clustering_is_deterministic_with_low_inertia(profiled, points):
    clusters = cluster_profiles(profiled)
    assert sorted_rows(clusters) == sorted_rows(
        cluster_profiles(profiled.repartition(7))
    )
    actual = _index_by_sample(clusters)
    x = points.to_numpy()
    means = points.groupby(actual.cluster).transform("mean")
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(points - means, axis=1), atol=1e-9
    )
    assert set(actual.cluster) <= set(range(8))

    def compute_lloyd_inertia(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(x, 8, replace=False)
        for _ in range(30):
            squared_distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                points.groupby(squared_distances.argmin(axis=1)).mean().to_numpy()
            )
        return squared_distances.min(axis=1).sum()

    assert (actual.distance**2).sum() <= 1.1 * min(
        map(compute_lloyd_inertia, range(10))
    )


def test_rare_profiles_get_own_clusters_despite_many_duplicates(spark):
    skewed_df = spark.range(50_000).selectExpr(
        "'r' AS run_id", "string(id) AS sample_id", "array(1D, least(id, 7)) AS profile"
    )
    clusters = cluster_profiles(skewed_df)
    assert clusters.where("distance > 1e-9").isEmpty()


def test_small_outlier_group_in_large_input_gets_own_cluster(spark):
    noise = "sin(id * 1.7), cos(id * 2.3), id % 7 * 5 + sin(id)"
    profiles_df = spark.range(100_000).selectExpr(
        "'r' AS run_id",
        "string(id) AS sample_id",
        f"array({noise}, if(id < 3, 300, 0)) AS profile",
    )
    sizes = cluster_profiles(profiles_df).groupBy("cluster").count()
    assert min(sizes.toPandas()["count"]) == 3


def _check_neighbours(
    actual: pd.DataFrame, points: pd.DataFrame, recall: float = 0.93
) -> None:
    x = points.to_numpy()
    runs = points.index.get_level_values(0).to_numpy()
    distances = np.array([np.linalg.norm(x - point, axis=1) for point in x])
    distances[runs[:, None] == runs] = np.inf
    query_idx = points.index.get_indexer(list(zip(actual.run_id, actual.sample_id)))
    neighbour_idx = points.index.get_indexer(
        list(zip(actual.other_run_id, actual.other_sample_id))
    )

    assert len(set(zip(query_idx, neighbour_idx))) == len(actual)
    assert (
        np.bincount(query_idx) == np.isfinite(distances).sum(axis=1).clip(max=5)
    ).all()
    np.testing.assert_allclose(
        actual.distance, distances[query_idx, neighbour_idx], atol=1e-9
    )
    assert (actual.distance <= np.sort(distances)[query_idx, 4] + 1e-9).mean() >= recall
    for _, rows in actual.sort_values("rank").groupby(list(SAMPLE_KEY)):
        assert list(rows["rank"]) == list(range(1, len(rows) + 1))
        assert rows.distance.is_monotonic_increasing


def test_similar_samples_against_brute_force_search(profiled, points):
    _check_neighbours(
        find_similar_samples(profiled, leaf=16, branches=4).toPandas(), points
    )
    _check_neighbours(
        find_similar_samples(profiled, slack=1, leaf=16).toPandas(), points, recall=1
    )


@pytest.mark.parametrize("size", ["tables", "large_tables"])
def test_similar_samples_maintain_recall_at_scale(spark, request, size):
    folder = request.getfixturevalue(size)
    sample_profiles = _index_by_sample(
        profiles.build_sample_profiles(read_facts(spark, folder))
    )
    points = pd.DataFrame(sample_profiles.profile.tolist(), sample_profiles.index)
    _check_neighbours(
        models.similar_samples(spark, folder).toPandas(), points, recall=0.99
    )


def test_similar_samples_with_skewed_run_and_duplicate_profiles(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", f"s{n}", rng.normal(0, 1, 6).tolist()) for n in range(900)]
    rows += [
        (run, f"copy{n}", [9.0] * 6) for run in ("a", "hot", "z") for n in range(40)
    ]
    rows += [(f"r{n % 9}", f"s{n}", rng.normal(4, 1, 6).tolist()) for n in range(200)]
    points = pd.DataFrame(
        [row[2] for row in rows], pd.MultiIndex.from_tuples(r[:2] for r in rows)
    )
    _check_neighbours(
        find_similar_samples(table(spark, PROFILE_SCHEMA, rows), leaf=80).toPandas(),
        points,
    )
    subset = rows[:30] + rows[-2:]
    actual = find_similar_samples(
        table(spark, PROFILE_SCHEMA, subset), leaf=10
    ).toPandas()
    _check_neighbours(actual, points.loc[[row[:2] for row in subset]])


def test_cell_type_prediction_trains_on_other_datasets_only(spark, study, profiled):
    relabelled_df = study.samples.selectExpr(
        *SAMPLE_KEY, "if(run_id = 'run5', 'secret', cell_type) AS cell_type"
    )
    actual = _index_by_sample(
        profiles.predict_cell_types(profiled, relabelled_df, study.runs)
    )
    true_labels = [f"type{int(sample[1:]) % 3}" for _, sample in actual.index]
    assert (
        len(actual) == 144 and (actual.predicted_cell_type == true_labels).mean() > 0.95
    )
    assert "secret" not in set(actual.loc["run5"].predicted_cell_type)

    single_run_predictions = profiles.predict_cell_types(
        profiled, study.samples, study.runs.where("run_id = 'run0'")
    )
    assert sorted_rows(single_run_predictions, "predicted_cell_type") == [(None,)] * 24


def test_imputation_beats_gene_mean_baseline_without_holdout_leakage(
    spark, study, counts
):
    imputed = (
        impute_counts(study.facts).toPandas().set_index(list(CELL_KEY)).sort_index()
    )
    log_counts = np.log2(1 + counts).rename("actual").reset_index()
    sample_rank = log_counts.groupby("run_id").sample_id.rank(method="dense")
    holdout_mask = ((log_counts.gene_id + sample_rank) % 10 == 0).to_numpy()
    holdout = imputed[imputed.kind == "hidden"]
    np.testing.assert_allclose(holdout.actual, log_counts.actual[holdout_mask])
    assert (imputed.kind == "absent").sum() == 25 * (GENES + 1) - len(counts["run0"])
    assert np.isfinite(imputed.estimate).all() and imputed.estimate.min() >= 0

    means = (
        log_counts[~holdout_mask]
        .groupby(["run_id", "gene_id"])
        .actual.mean()
        .rename("plain")
    )
    evaluation = holdout.join(means).dropna()
    error, baseline_error = (
        np.linalg.norm(evaluation[name] - evaluation.actual)
        for name in ("estimate", "plain")
    )
    assert error < 0.85 * baseline_error

    perturbed = [
        (*key, 10**6 if is_holdout else n)
        for (key, n), is_holdout in zip(counts.items(), holdout_mask)
    ]
    reimputed = (
        impute_counts(facts(spark, perturbed))
        .toPandas()
        .set_index(list(CELL_KEY))
        .sort_index()
    )
    np.testing.assert_allclose(reimputed.estimate, imputed.estimate, atol=1e-9)


def test_count_models_recover_simulated_effects(study, monkeypatch):
    monkeypatch.setattr(count_model, "SUMS_PER_TASK", 800)
    fits = count_model.fit_count_models(study.facts, study.samples).toPandas()
    untested = fits[fits.reason.notna()].groupby(["run_id", "reason"]).size().to_dict()
    assert untested == {
        ("run0", "no_reads"): 1,
        ("unlisted", "no_labelled_samples"): GENES,
    }
    fits = fits[fits.reason.isna()].drop(columns="reason")
    assert fits.converged.all()
    assert set(zip(fits.factor, fits.level, fits.baseline)) == {
        ("status", "treated", "control"),
        ("cell_type", "type1", "type0"),
        ("cell_type", "type2", "type0"),
    }
    assert len(fits) == 6 * GENES * 3 and fits.notna().all(axis=None)
    assert fits.dispersion.median() == pytest.approx(TRUE_DISPERSION, rel=0.25)

    status_fits = fits[fits.factor == "status"]
    changed, unchanged = (
        status_fits[(status_fits.gene_id >= GENES - CHANGED_GENES) == is_changed]
        for is_changed in (True, False)
    )
    assert changed.log2_fold_change.abs().mean() == pytest.approx(
        TRUE_LOG2_CHANGE, abs=0.1
    )
    assert (changed.q_value < 0.05).all()
    assert 0.02 < (unchanged.p_value < 0.05).mean() < 0.09
    assert (
        unchanged.shrunken_log2_fold_change.abs() < unchanged.log2_fold_change.abs()
    ).all()


def test_count_models_report_reason_for_untestable_genes(study):
    confounded_df = study.samples.where(
        "run_id = 'run1' AND group_name IN ('type0.control', 'type1.treated', 'type2.control') "
        "OR run_id = 'run2' AND sample_id < 's06' "
        "OR run_id = 'run3' AND group_name = 'type0.control'"
    )
    fits = count_model.fit_count_models(study.facts, confounded_df).toPandas()
    assert (fits.reason.isna() == fits.p_value.notna()).all()
    assert (fits.groupby("run_id").gene_id.nunique() >= GENES).all()
    labelled = fits[fits.reason != "no_labelled_samples"]
    assert set(zip(labelled.run_id, labelled.level, labelled.reason)) == {
        ("run1", "type2", None),
        *(("run1", level, "confounded") for level in ("type1", "treated")),
        *(("run2", level, "no_replicates") for level in ("type1", "type2", "treated")),
        ("run3", None, "no_comparison"),
    }


def test_count_models_are_independent_of_gene_partitioning(study, monkeypatch):
    def fit() -> pd.DataFrame:
        single_run_df = study.facts.where("run_id = 'run0'")
        fits = count_model.fit_count_models(single_run_df, study.samples)
        return fits.toPandas().sort_values(["level", "gene_id"], ignore_index=True)

    single_task_fits = fit()
    monkeypatch.setattr(count_model, "SUMS_PER_TASK", 1)
    multi_task_fits = fit()
    pd.testing.assert_frame_equal(multi_task_fits, single_task_fits, atol=1e-5)


def test_batch_correction_matches_ridge_fit_and_preserves_biological_variance(study):
    # Two runs lack one cell type, which per-run centring would mistake for a batch effect.
    unbalanced_df = study.facts.where(
        "run_id > 'run1' OR sample_id NOT RLIKE 's(00|03|06|09|12|15|18|21)'"
    )
    result = remove_batch_effects(study.runs, study.samples, unbalanced_df).toPandas()
    assert set(result.run_id) == {f"run{n}" for n in range(6)} and result.notna().all(
        axis=None
    )

    gene = result[result.gene_id == 5]
    factors = [
        pd.get_dummies(f)
        for f in (gene.group_name, gene.run_id, gene.run_id + gene.flowcell)
    ]
    design = np.hstack(factors).astype(float)
    penalty = np.repeat([0, 0.1, 2.0], [factor.shape[1] for factor in factors])
    coefficients = np.linalg.solve(
        design.T @ design + np.diag(penalty), design.T @ gene.log_cpm
    )
    np.testing.assert_allclose(
        gene.corrected_log_cpm, gene.log_cpm - design @ (coefficients * (penalty > 0))
    )

    def variance_between(value_col: str, between_col: str, within_col: str) -> float:
        means = result.groupby(["gene_id", within_col, between_col])[value_col].mean()
        return means.groupby(["gene_id", within_col]).var().mean()

    batch_variance = variance_between("log_cpm", "run_id", "group_name")
    assert (
        variance_between("corrected_log_cpm", "run_id", "group_name")
        < 0.15 * batch_variance
    )
    biological_variance = variance_between("log_cpm", "group_name", "run_id")
    assert variance_between(
        "corrected_log_cpm", "group_name", "run_id"
    ) == pytest.approx(biological_variance, rel=0.01)


def test_batch_correction_includes_dataset_with_empty_latest_run(spark, study):
    empty_run_df = table(
        spark, "dim_run", [("empty", "dataset of run1", "1", "c", "s", at(1))]
    )
    facts_df = study.facts.where("run_id IN ('run1', 'run2') AND gene_id < 3")
    result = remove_batch_effects(
        study.runs.union(empty_run_df), study.samples, facts_df
    )
    current_flags = sorted_rows(result.select("run_id", "is_current").distinct())
    assert current_flags == [("run1", False), ("run2", True)]


def test_batch_correction_with_twenty_thousand_groups(spark):
    """Each group has one sample in each of two runs, and the second run doubles gene 0's count."""
    runs = table(spark, "dim_run", [(run, run, "1", "c", "s", at(0)) for run in "01"])
    df = spark.range(80_000).selectExpr(
        "string(id % 2) AS run_id",
        "id div 2 % 2 AS gene_id",
        "string(id div 4) AS sample_id",
        *(
            f"string(id div 4) AS {name}"
            for name in ("cell_type", "status", "group_name")
        ),
        "'library' AS library_name",
        "if(id % 4 = 1, 20L, 10L) AS expression_value",
    )
    result = remove_batch_effects(runs, df, df).where("gene_id = 0").toPandas()
    assert len(result) == 40_000
    np.testing.assert_allclose(
        result.corrected_log_cpm, result.log_cpm.mean(), atol=1e-5
    )
