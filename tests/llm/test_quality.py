import numpy as np
import pytest

from ratecast.llm import robust
from ratecast.llm.quality import BASE_STATISTICS, score_quality
from ratecast.operators.joins import HotKeys, materialize_lookup
from ratecast.scratch import create_small_df
from tests.llm import brute_force, samples


def compute_reference_mcd_distances(points, resolution):
    """Compute reweighted minimum covariance determinant (MCD) distances using exact C-steps from random starts."""
    rng, (n, dimensions) = np.random.default_rng(0), points.shape

    def fit_subset(subset, support_fraction):
        covariance = np.cov(points[subset].T, bias=True) * robust.consistency_factor(
            support_fraction, dimensions
        )
        covariance += resolution**2 * np.eye(dimensions)
        centred = points - points[subset].mean(axis=0)
        return np.linalg.det(covariance), np.sum(
            centred @ np.linalg.inv(covariance) * centred, axis=1
        )

    def run_c_steps():
        fit = fit_subset(rng.choice(n, dimensions + 1, replace=False), 1)
        for _ in range(30):
            fit = fit_subset(
                np.argsort(fit[1])[: int(np.ceil(robust.SUPPORT_FRACTION * n))],
                robust.SUPPORT_FRACTION,
            )
        return fit

    _, raw_distances = min((run_c_steps() for _ in range(30)), key=lambda fit: fit[0])
    return fit_subset(
        raw_distances <= robust.chi_square_quantile(0.975, dimensions), 0.975
    )[1]


@pytest.mark.parametrize(
    "share, dimensions, value",
    [(0.95, 1, 3.8415), (0.5, 2, 1.3863), (0.9999, 6, 27.8563)],
)
def test_chi_square_quantiles_match_published_tables(share, dimensions, value):
    assert robust.chi_square_quantile(share, dimensions) == pytest.approx(
        value, abs=1e-3
    )


def test_outliers_are_not_masked_at_20_percent_contamination(spark, as_if_large):
    rng, groups = np.random.default_rng(5), {}
    for group, size in ((1, 1500), (2, 300)):
        points = (
            rng.standard_normal((size, 3))
            @ np.array([[1, 0.9, 0], [0, 0.3, 0.5], [0, 0, 2]])
            + 10 * group
        )
        points[: size // 5] = rng.normal([2, -2, 0], 0.1, (size // 5, 3)) + 10 * group
        groups[group] = points
    input_rows = [
        (group, index, *point)
        for group, points in groups.items()
        for index, point in enumerate(points)
    ]
    input_rows += [(3, 0, 1.0, 1.0, 1.0)] * 60
    points_df = create_small_df(
        spark, input_rows, "group int, no int, x0 double, x1 double, x2 double"
    )
    group_sizes = materialize_lookup(
        points_df.groupBy("group").count().toDF("group", "n"), "group"
    )

    estimator = robust.CovarianceEstimator([0.01] * 3)
    hot_keys = HotKeys(points_df)
    actual = (
        estimator.with_distance(
            points_df, estimator.fit(points_df, group_sizes, hot_keys), hot_keys
        )
        .orderBy("no")
        .toPandas()
    )
    for group, points in groups.items():
        distances = actual.distance[actual.group == group].to_numpy()
        assert distances[: len(points) // 5].min() > 50
        np.testing.assert_allclose(
            distances, compute_reference_mcd_distances(points, 0.01), rtol=0.1, atol=0.1
        )
    assert actual.distance[actual.group == 3].max() == pytest.approx(0, abs=1e-6)


def test_computes_edge_case_statistics_and_per_source_baselines(spark):
    def generate_uppercase_text(seed):
        return samples.generate_text(seed, 150).upper()

    normal_rows = [
        (100 + seed, samples.generate_text(seed, 150), "en", "calm", 0)
        for seed in range(80)
    ]
    uppercase_rows = [
        (200 + seed, generate_uppercase_text(seed), "en", None, 0) for seed in range(80)
    ]
    unique_source_rows = [
        (300 + seed, samples.generate_text(seed, 150), None, f"site{seed}", 0)
        for seed in range(80)
    ]
    junk_text = " ".join(f"#{number}$%" for number in range(150))
    outlier_candidates = [
        (400, generate_uppercase_text(400), "en", "calm", 0),
        (401, samples.generate_text(401, 150), "en", None, 0),
        (
            402,
            samples.generate_text(402, 150).replace(" ", "### "),
            None,
            "another site",
            0,
        ),
        (403, junk_text, "rare", "calm", 0),
        (404, junk_text, "en", "a source of one", 0),
        (405, samples.generate_text(405, 150), "rare", "calm", 0),
        (406, samples.generate_text(406, 150), "en", "another source of one", 0),
    ]
    edge_case_rows = [
        (doc_id, text, "odd", "odd", None)
        for doc_id, text in samples.make_edge_case_texts()
    ]
    boundary_rows = [
        (500, samples.generate_text(500, 49), "odd", "odd", 0),
        (501, samples.generate_text(500, 50), "odd", "odd", 0),
    ]
    input_rows = (
        normal_rows
        + uppercase_rows
        + unique_source_rows
        + outlier_candidates
        + edge_case_rows
        + boundary_rows
    )
    scores_df = score_quality(
        samples.with_clashing_columns(
            create_small_df(spark, input_rows, samples.DOCUMENT_SCHEMA)
        )
    )
    rows = scores_df.select(
        "doc_id", *BASE_STATISTICS, "base_failed", "kept", "distance", "standard"
    ).collect()

    expected_stats = [
        (doc_id, *brute_force.text_statistics(text)) for doc_id, text, *_ in input_rows
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_stats]
    assert samples.to_sorted_tuples(
        row[:7] for row in rows
    ) == samples.to_sorted_tuples(expected)
    assert not any(row.kept or row.distance for row in rows if row.base_failed)
    assert all(row.distance is not None for row in rows if not row.base_failed)
    assert {row.doc_id for row in rows if not row.kept and not row.base_failed} == {
        400,
        401,
        402,
        403,
        404,
    }
    baselines = [
        row.standard
        for doc_id in range(400, 407)
        for row in rows
        if row.doc_id == doc_id
    ]
    assert baselines == [
        "source",
        "source",
        "language",
        "corpus",
        "language",
        "corpus",
        "language",
    ]


def test_single_document_uses_corpus_baseline(spark, as_if_large):
    [row] = score_quality(
        samples.create_documents_df(spark, [(1, samples.generate_text(1, 90))])
    ).collect()
    assert (row.kept, row.standard) == (
        True,
        "corpus",
    ) and row.distance == pytest.approx(0, abs=1e-9)
