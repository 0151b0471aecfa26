import numpy as np
import pytest

from airledger.analytics import jobs
from airledger.definitions import load_definition
from airledger.operators.kmeans import assign_clusters
from airledger.plans.facts import SECTOR_TONNES_COLUMNS
from airledger.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, connect_duckdb


def standardized(points):
    std = points.std(axis=0, ddof=1)
    return (points - points.mean(axis=0)) / np.where(std > 1e-12, std, np.inf)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(1), []
    for _ in range(50):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def assert_good_clustering(points, assignments, k):
    points, labels = standardized(points), np.array(
        [row.cluster_id for row in assignments]
    )
    assert sorted(set(labels)) == list(range(k))
    sq_distances = squared_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(k)])
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert [row.cluster_size for row in assignments] == np.bincount(labels)[
        labels
    ].tolist()
    assert [row.distance for row in assignments] == pytest.approx(
        np.sqrt(assigned_sq_distances), abs=1e-9
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).all()
    assert assigned_sq_distances.sum() <= 1.1 * best_kmeans_cost(points, k)


def create_points_df(spark, points):
    return spark.createDataFrame(
        [(key, *map(float, point)) for key, point in enumerate(points)],
        "key int, x double, y double",
    )


def test_clusters_heavy_tailed_points_regardless_of_partitioning(spark):
    points = np.random.default_rng(0).lognormal(sigma=1.5, size=(4_000, 2))
    points_df = create_points_df(spark, points)
    assignments = sorted(assign_clusters(points_df, "key", ["x", "y"], 4).collect())
    assert_good_clustering(points, assignments, 4)
    repartitioned = sorted(
        assign_clusters(points_df.repartition(3, "x"), "key", ["x", "y"], 4).collect()
    )
    assert [row.cluster_id for row in repartitioned] == [
        row.cluster_id for row in assignments
    ]


def test_rare_points_among_many_duplicates_get_separate_clusters(spark):
    result_df = assign_clusters(
        create_points_df(spark, [(0, 5)] * 300 + [(1, 5), (2, 5), (3, 5)]),
        "key",
        ["x", "y"],
        4,
    )
    assert (
        sorted(result_df.select("cluster_size", "cluster_id").distinct().collect())[-1][
            0
        ]
        == 300
    )
    assert result_df.select("cluster_id").distinct().count() == 4


@pytest.mark.parametrize(
    "points, sizes",
    [([], []), ([(1, 1)], [1]), ([(0.1, 0.3)] * 3 + [(0.7, 0.3)], [1, 3, 3, 3])],
)
def test_cluster_count_does_not_exceed_distinct_point_count(spark, points, sizes):
    result_df = assign_clusters(create_points_df(spark, points), "key", ["x", "y"], 4)
    assert_same_rows(
        result_df.select("cluster_size", "distance"), [(size, 0.0) for size in sizes]
    )


def test_climate_clusters_uses_latest_year(spark, sample_dir, tmp_path):
    shares_sql = ", ".join(
        f"coalesce({column}, 0) / total_emissions_mtco2"
        for column in SECTOR_TONNES_COLUMNS.values()
    )
    profiles = connect_duckdb(sample_dir).sql(f"""
        WITH facts AS ({load_definition("plans.fct_country_year")})
        SELECT country_name, co2_per_capita, renewable_pct, gdp_usd, {shares_sql}
        FROM facts
        WHERE emission_year = (SELECT max(emission_year) FROM facts) AND total_emissions_mtco2 > 0
            AND co2_per_capita + renewable_pct + gdp_usd IS NOT NULL
        """)
    profiles = sorted(profiles.fetchall())
    result_df = jobs.climate_clusters(spark, sample_dir, str(tmp_path))
    assert sorted(row.country_name for row in result_df.collect()) == [
        row[0] for row in profiles
    ]
    assert_good_clustering(
        np.array([row[1:] for row in profiles]), sorted(result_df.collect()), 4
    )
    counts_df = Warehouse(spark, str(tmp_path)).read("clusters_by_income")
    assert_same_rows(counts_df, result_df.groupBy("cluster_id", "income_level").count())
