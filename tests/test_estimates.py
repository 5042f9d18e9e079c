"""Tests that check approximate, sampled and ML-based queries against exact results or known ground truth."""

import math
from collections import Counter
from datetime import timedelta
from itertools import groupby, product

import numpy as np
import pytest

from evenstep.learning import injury, phases
from evenstep.operators import cohorts, pairs, traffic
from evenstep.operators.insoles import LOADED_NEWTONS
from evenstep.plans import core, quality, statistics, studies
from evenstep.settings import Limits
from evenstep.sources.tables import INSOLE_SAMPLES, WALK_SAMPLES
from tests.helpers import assert_result, collect_rows, make_samples_df, settings
from tests.naive import statistics as naive_statistics
from tests.naive.maths import (
    group_by_key,
    compute_symmetry_index,
    is_finite,
    mean,
    safe_divide,
    variance,
)
from tests.naive.studies import random_effects


def check_permutation_tests(rows, tables):
    rng = np.random.default_rng(0)
    actual = {row[:3]: row[3:] for row in rows}
    samples = {key: feet for key, *feet in naive_statistics.samples(tables, 2)}
    assert actual.keys() == samples.keys()
    for key, (left, right) in samples.items():
        mean_diff = mean(left) - mean(right)
        permuted = rng.permuted(np.tile(left + right, (8000, 1)), axis=1)
        p = np.mean(
            np.abs(permuted[:, : len(left)].mean(1) - permuted[:, len(left) :].mean(1))
            >= abs(mean_diff) - 1e-9
        )
        assert actual[key][:3] == pytest.approx(
            (len(left), len(right), mean_diff), abs=1e-9
        )
        assert abs(actual[key][3] - p) <= 0.003 + 4 * math.sqrt(p * (1 - p) / 1000)


def check_bootstrap_intervals(rows, tables):
    rng = np.random.default_rng(0)
    actual = {row[:3]: row[3:] for row in rows}
    samples = {
        key: feet
        for key, *feet in naive_statistics.samples(tables, 5)
        if any(map(any, feet))
    }
    assert actual.keys() == samples.keys()
    for key, feet in samples.items():
        left, right = (
            rng.choice(foot, (8000, len(foot))).mean(axis=1) for foot in feet
        )
        bounds = np.quantile(
            200 * (left - right) / np.maximum(left + right, 1e-300),
            [0.005, 0.05, 0.95, 0.995],
        )
        sym_index, ci_low, ci_high = actual[key]
        assert sym_index == pytest.approx(
            compute_symmetry_index(*map(mean, feet)), abs=1e-9
        )
        assert bounds[0] - 1e-9 <= ci_low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= ci_high <= bounds[3] + 1e-9


def check_clusters(rows, points):
    """Validate cluster assignments, given as ``rows`` of (key in ``points``, cluster number, distance to centroid)."""
    assert sorted(row[0] for row in rows) == sorted(points)
    x = np.array([points[row[0]] for row in rows])
    labels = np.array([row[1] for row in rows]) - 1
    assert set(labels) == set(range(min(4, len(np.unique(x, axis=0)))))
    centroids = np.array(
        [x[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = np.linalg.norm(x[:, None] - centroids, axis=2)
    assigned_dist = distances[np.arange(len(x)), labels]
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert [row[2] for row in rows] == pytest.approx(assigned_dist, abs=1e-9)
    assert np.mean(assigned_dist <= distances.min(axis=1) + 1e-12) >= 0.99
    baseline_clusters = [
        part for part in np.array_split(x[x[:, 0].argsort()], 4) if len(part)
    ]
    assert (
        assigned_dist @ assigned_dist
        <= sum(((part - part.mean(axis=0)) ** 2).sum() for part in baseline_clusters)
        + 1e-9
    )


def compute_neighbour_recall(rows, points):
    """Validate ``rows`` of (key, rank, neighbour key, distance) and return recall@5.

    Keys index ``points`` and start with the subject ID.
    """
    x = np.array(list(points.values()))
    subjects = np.array([key[0] for key in points])
    hits = []
    actual = group_by_key((row[0], row[1:]) for row in rows)
    for key, point in points.items():
        exact_distances = np.sort(
            np.linalg.norm(x[subjects != key[0]] - point, axis=1)
        )[:5]
        ranks, neighbours, distances = zip(*sorted(actual[key]))
        assert ranks == tuple(range(1, len(exact_distances) + 1))
        assert len(set(neighbours)) == len(exact_distances) and all(
            other[0] != key[0] for other in neighbours
        )
        assert list(distances) == sorted(distances)
        assert np.allclose(
            distances,
            [np.linalg.norm(points[other] - point) for other in neighbours],
            rtol=0,
            atol=1e-9,
        )
        hits += [distance <= exact_distances[-1] + 1e-6 for distance in distances]
    return np.mean(hits)


def compute_roc_auc(scores, is_injured):
    scores = np.array(scores)
    is_injured = np.array(is_injured)
    return np.mean(np.sign(scores[is_injured, None] - scores[~is_injured]) + 1) / 2


@pytest.mark.usefixtures("tight_limits")
def test_permutation_pvalues(spark, odd_tables):
    check_permutation_tests(
        collect_rows(statistics.permutation_tests(spark, odd_tables.path)), odd_tables
    )


@pytest.mark.usefixtures("tight_limits")
def test_bootstrap_intervals(spark, odd_tables):
    check_bootstrap_intervals(
        collect_rows(statistics.bootstrap_symmetry_interval(spark, odd_tables.path)),
        odd_tables,
    )


def test_acceleration_quantiles_are_within_rank_error(spark, sample_tables):
    values = group_by_key(
        ((r.cohort, r.side, axis), v)
        for r in sample_tables.labelled
        for axis in "XYZ"
        for v in r.filtered(axis)
    )
    rows = collect_rows(
        studies.approx_acceleration_quantiles(spark, sample_tables.path)
    )
    assert len(rows) == 7 * len(values)
    for *key, pct, n, accel in rows:
        sorted_values = sorted(values[tuple(key)])
        assert n == len(sorted_values)
        low = math.floor((pct / 100 - 0.001) * n) - 1
        high = math.ceil((pct / 100 + 0.001) * n)
        assert sorted_values[low] - 1e-9 <= accel <= sorted_values[high] + 1e-9


def test_daily_activity_is_exact_at_low_cardinality(spark, odd_tables):
    keys_by_day = group_by_key(
        (ts.date(), key)
        for ts, *key in odd_tables.rows(
            "walk_samples", "received_at", "subject_id", "file_name"
        )
    )

    def count_active_subjects(end_date, n_days):
        return len(
            {
                subject
                for offset in range(n_days)
                for subject, _ in keys_by_day.get(end_date - timedelta(offset), [])
            }
        )

    expected = [
        (
            day,
            len(rows),
            len(set(map(tuple, rows))),
            *(count_active_subjects(day, n) for n in (1, 7, 28)),
        )
        for day, rows in keys_by_day.items()
    ]
    assert_result(quality.approx_active_subjects(spark, odd_tables.path), expected)


def test_daily_activity_at_high_cardinality_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    samples_df = spark.range(150_000).selectExpr(
        "id AS folder_id",
        "'a' AS file_name",
        "timestamp_seconds(id % 3 * 86400 - 1) AS received_at",
    )
    baseline, with_duplicates = (
        sorted(collect_rows(traffic.daily_activity(df).drop("n_rows")))
        for df in (samples_df.coalesce(1), samples_df.union(samples_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert [row[-1] for row in baseline] == pytest.approx(
        [50_000, 100_000, 150_000], rel=0.03
    )


def test_review_sample_draws_distinct_pairs_from_each_stratum(spark, odd_tables):
    strata = group_by_key(
        ((s.id, a.cohort), (n, a.name, b.name))
        for s in odd_tables.studies
        for n, a, b in s.pairs("trial")
    )
    sampled = group_by_key(
        (row[:2], row[2:])
        for row in collect_rows(core.review_sample(spark, odd_tables.path))
    )
    assert sampled.keys() == strata.keys()
    for key, rows in sampled.items():
        assert sorted(row[:2] for row in rows) == [
            (n + 1, len(strata[key])) for n in range(min(3, len(strata[key])))
        ]
        assert len({row[2:] for row in rows} & set(strata[key])) == len(rows)


def test_pair_sampling_is_uniform_and_deterministic(spark):
    candidates_df = spark.range(12_000).selectExpr(
        "id div 6 AS folder_id",
        "'study' AS kind",
        "'normal' AS cohort",
        "int(id % 6) AS pair_no",
        "'' AS left_file",
    )
    first_df, second_df = (
        pairs.sample_pairs(df, ["folder_id"], size=3)
        for df in (candidates_df, candidates_df.repartition(3))
    )
    assert_result(first_df, collect_rows(second_df))
    assert list(
        Counter(row.pair_no for row in first_df.collect()).values()
    ) == pytest.approx([1000] * 6, abs=90)


def make_labelled_examples(spark, features, is_injured):
    rows = [
        (i, "study", 1, "", "injury" if label else "normal", *map(float, x))
        for i, (x, label) in enumerate(zip(features, is_injured))
    ]
    return spark.createDataFrame(
        rows, ["folder_id", "kind", "pair_no", "left_file", "cohort", *injury.FEATURES]
    )


def test_classifier_learns_predictive_axis_under_cross_validation(spark):
    rng = np.random.default_rng(0)
    is_injured = rng.random(600) < 0.4
    features = np.abs(rng.normal(0, 0.3, (600, 3)) + np.outer(is_injured, [0, 0.7, 0]))
    scores = [
        row.score
        for row in injury.cross_validate(
            make_labelled_examples(spark, features, is_injured)
        )
        .orderBy("folder_id")
        .collect()
    ]
    assert compute_roc_auc(scores, is_injured) > max(
        0.85, compute_roc_auc(features.mean(axis=1), is_injured)
    )


def test_flipped_labels_are_flagged(spark):
    rng = np.random.default_rng(0)
    is_injured = rng.random(400) < 0.5
    is_flipped = np.arange(400) % 40 == 0
    features = np.abs(rng.normal(0, 0.05, (400, 3)) + 0.6 * is_injured[:, None])
    issues_df = injury.find_label_issues(
        injury.cross_validate(
            make_labelled_examples(spark, features, is_injured ^ is_flipped)
        )
    )
    flagged_ids = {row.folder_id for row in issues_df.collect()}
    assert flagged_ids <= set(np.flatnonzero(is_flipped)) and len(flagged_ids) >= 8


def test_held_out_fold_is_excluded_from_training(spark):
    scored_df = injury.cross_validate(
        make_labelled_examples(spark, np.eye(10, 3), [i == 0 for i in range(10)])
    )
    assert_result(
        scored_df.filter("score IS NULL AND predicted IS NULL").select(
            "folder_id", "fold"
        ),
        [(0, 1), (5, 1)],
    )


def test_meta_analysis_handles_extreme_differences_in_study_variance(spark):
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for axis, between_sd in zip("XYZ", (30, 0.5, 0)):
        effects = []
        for study, within_sd in enumerate(np.logspace(-5, 1, 12)):
            normal, injured = (
                mu + within_sd * np.array([-1, 0, 1])
                for mu in (20, 100 + between_sd * rng.normal())
            )
            rows += [
                (study, "study", axis, cohort, float(v))
                for cohort, values in (("normal", normal), ("injury", injured))
                for v in values
            ]
            effects.append(
                (
                    injured.mean() - normal.mean(),
                    (variance(list(normal)) + variance(list(injured))) / 3,
                )
            )
        expected.append((axis, *random_effects(effects)))
    indices_df = spark.createDataFrame(
        rows, ["folder_id", "kind", "axis", "cohort", "sym_index"]
    )
    assert_result(cohorts.meta_analysis(indices_df), expected)


@pytest.mark.usefixtures("tight_limits")
def test_phases_recover_known_stance_time_regardless_of_amplitude(spark):
    rng = np.random.default_rng(0)
    true_labels = {}
    files = {}
    for (side, n_stance, scale), n in product(
        (("L", 7, 1), ("R", 5, 6)), range(1, 1500)
    ):
        name = f"{side}_sensor_1.csv"
        true_labels[name, n] = "stance" if n < 320 or n % 10 < n_stance else "swing"
        values = rng.normal(0, 0.05, 3) + (
            true_labels[name, n] == "swing"
        ) * rng.normal(0, 4, 3)
        files.setdefault(name, {})[n] = [
            None,
            *(scale * values if n != 700 else [None] * 3),
        ]
    samples_df = make_samples_df(spark, {1: files})
    labels = {
        (name, n): phase
        for name, n, phase in collect_rows(
            phases.label_phases(samples_df).select("file_name", "line_no", "phase")
        )
    }
    assert labels.keys() == true_labels.keys()
    assert labels["L_sensor_1.csv", 700] is None
    assert np.mean([labels[key] == true_labels[key] for key in true_labels]) > 0.98
    comparison = phases.compare_stance(samples_df).first()
    assert (comparison.stance_s_right, comparison.swing_s_right) == pytest.approx(
        (0.5, 0.5), abs=0.02
    )
    assert (comparison.stance_s_left, comparison.swing_s_left) == pytest.approx(
        (0.7, 0.3), abs=0.02
    )
    assert (
        comparison.stance_ratio == pytest.approx(1.4, abs=0.055)
        and comparison.method == "rule"
    )


def compute_step_stats(phase_codes, line_nos):
    """Return the step count and the mean stance and swing durations in seconds."""
    runs = [
        (code, [n for _, n in run])
        for code, run in groupby(zip(phase_codes, line_nos), lambda item: item[0])
    ]
    windows = (zip(*runs[i : i + 4]) for i in range(len(runs) - 3))
    steps = [(lines[2], lines[1]) for codes, lines in windows if codes == tuple("GAGA")]
    steps = [
        (stance, swing)
        for stance, swing in steps
        if 6 <= len(stance + swing) <= 20
        and stance[-1] - swing[0] + 1 == len(stance + swing)
    ]
    return len(steps), *(
        mean([len(step[phase]) / 10 for step in steps]) for phase in (0, 1)
    )


def check_steps(rows, tables):
    """Check each trial's step metrics against its phase codes and return the codes by recording."""
    actual = {row[:2]: row[2:] for row in rows}
    phase_codes = {}
    assert sorted(row[:2] for row in rows) == sorted(
        trial[:2] for trial in tables.trials
    )
    for subject, trial, *feet in tables.trials:
        method, *values = actual[subject, trial]
        phase_codes.update(zip(feet, values[:2]))
        for foot in feet:
            expected_mask = "".join(
                "G" if all(map(is_finite, fields[1:])) else "-"
                for fields in foot.lines.values()
            )
            assert phase_codes[foot].replace("A", "G") == expected_mask
        steps, stance, swing = zip(
            *(compute_step_stats(phase_codes[foot], foot.lines) for foot in feet)
        )
        assert method == "learnt" and values[2:] == pytest.approx(
            [*steps, *stance, *swing, safe_divide(*stance)]
        )
    return phase_codes


def make_noisy_recording(spark, n_lines):
    """Build a synthetic recording with drift, noise, spikes and packet loss, plus insole data for its start.

    Each stride spans eleven samples, seven of which are stance.
    """
    rng = np.random.default_rng(3)
    n = np.arange(1, n_lines + 1)
    angle = 2 * np.pi * (n % 11 - 8.5) / 11
    signal = np.column_stack(
        [
            4 * np.cos(angle) + 2 * np.cos(2 * angle),
            3 * np.sin(2 * angle),
            np.sin(3 * angle),
        ]
    )
    values = signal + rng.normal(0, 0.6, signal.shape) + n[:, None] / 4000
    values[rng.integers(0, n_lines, n_lines // 150), 0] += 80
    lines = {
        int(i): [None, *row] for i, row in zip(n, values) if i % 1000 >= 50 or i < 1000
    }
    samples_df = make_samples_df(
        spark,
        {
            1: {
                "L_sensor_1.csv": lines,
                "R_sensor_1.csv": {i: lines[i] for i in range(1, 900)},
            }
        },
    )
    insoles_df = samples_df.filter("line_no < 3000").selectExpr(
        "*", "float(if(line_no % 11 < 7, 650, 12)) AS force_n"
    )
    return samples_df, insoles_df


def test_phases_are_independent_of_chunk_size(spark):
    samples_df, insoles_df = make_noisy_recording(spark, 45_000)
    labels, comparisons = [], []
    for chunk_size in (460, 16_384, 2**20):
        with settings(spark, {Limits.CHUNK_SIZE.key: chunk_size}):
            labels.append(
                sorted(
                    collect_rows(
                        phases.label_phases(samples_df, insoles_df).drop("method")
                    )
                )
            )
            comparisons.append(phases.compare_stance(samples_df, insoles_df).first())
    assert labels[0] == labels[1] == labels[2] and len(labels[0]) > 40_000
    assert comparisons[0] == comparisons[1] == comparisons[2]
    assert (
        np.mean(
            [(phase == "stance") == (n % 11 < 7) for *_, n, phase, _, _ in labels[0]]
        )
        > 0.98
    )
    assert (comparisons[0].stance_s_left, comparisons[0].swing_s_left) == pytest.approx(
        (0.7, 0.4), abs=0.01
    )
    left_line_nos = [n for *_, name, n, _, _, _ in labels[0] if name.startswith("L")]
    assert comparisons[0].steps_left == pytest.approx(
        compute_step_stats(("AG"[n % 11 < 7] for n in left_line_nos), left_line_nos)[0],
        rel=0.01,
    )


def test_method_selection_requires_both_phases_but_not_class_balance(spark):
    samples_df, insoles_df = make_noisy_recording(spark, 900)
    one_per_phase_df = insoles_df.filter("line_no IN (105, 106)")
    stance_only_df = insoles_df.filter("force_n > 50")
    assert (
        phases.compare_stance(samples_df, one_per_phase_df).first().method == "learnt"
    )
    assert phases.label_phases(samples_df, insoles_df, "rule").first().method == "rule"
    assert phases.label_phases(samples_df, stance_only_df).first().method == "rule"
    with pytest.raises(ValueError):
        phases.label_phases(samples_df, None, "learnt")


@pytest.mark.parametrize(("has_insoles", "accuracy"), [(True, 0.85), (False, 0.75)])
def test_phases_match_insole_labels_for_held_out_subjects(
    spark, sample_tables, has_insoles, accuracy
):
    samples_df, insoles_df = (
        table.read(spark, sample_tables.path)
        for table in (WALK_SAMPLES, INSOLE_SAMPLES)
    )
    subjects = sorted(
        {subject for (subject,) in sample_tables.rows("insole_samples", "subject_id")}
    )
    is_held_out = insoles_df["folder_id"].isin(subjects[::3])
    labels_df = phases.label_phases(
        samples_df, insoles_df.filter(~is_held_out) if has_insoles else None
    ).filter("is_walking")
    joined_df = labels_df.join(
        insoles_df.filter(is_held_out), ["folder_id", "file_name", "line_no"]
    )
    assert (
        joined_df.selectExpr(
            f"avg(int((phase = 'stance') = (force_n >= {LOADED_NEWTONS})))"
        ).first()[0]
        > accuracy
    )
