"""Deterministic k-means clustering.

MLlib's k-means samples initial centres per partition, so its result depends on the input partitioning. It also
uses a single initialization, which often converges to a poor local optimum on heavy-tailed data. This module
runs many hash-seeded k-means++ initializations in parallel over all points. Each iteration is one aggregation
by run and cluster, and only cluster summaries are collected to the driver.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from airledger.functions.statistics import spread
from airledger.sources.scratch import checkpoint

Centres = list[list[float]]


def assign_clusters(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    num_runs: int = 40,
) -> DataFrame:
    """Add ``cluster_id``, ``cluster_size`` and each row's ``distance`` to its cluster centre.

    Features must be non-null. They are standardized to z-scores, and constant features are ignored. The result has
    ``k`` non-empty clusters, or one per distinct point if there are fewer. ``key`` uniquely identifies each row.
    """
    points = checkpoint(_with_scaled_features(checkpoint(df), features))
    runs = _run_lloyd_iterations(
        points, key, _init_centres(points, key, k, seed, num_runs)
    )

    def get_sort_key(run_id: int) -> tuple:
        """Order runs best first. Costs are rounded so that floating-point summation order cannot break ties."""
        clusters = runs[run_id][1]
        return -len(clusters), float(f"{sum(row.cost for row in clusters):.9g}"), run_id

    centres, clusters = (
        runs[min(runs, key=get_sort_key)] if runs else ([[0.0] * len(features)], [])
    )
    assigned_df = _assign_to_centres(points, {0: centres})
    sizes = F.lit([row.size for row in clusters]).cast("array<bigint>")
    metrics = {
        "cluster_size": F.get(sizes, "cluster_id"),
        "distance": F.sqrt("_squared"),
    }
    return assigned_df.withColumns(metrics).select(*df.columns, "cluster_id", *metrics)


def _with_scaled_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    means, stddevs = df.agg(
        F.array(*map(F.avg, features)), F.array(*map(spread, features))
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(features, means, stddevs)
    ]
    return df.withColumn("_point", F.array(*z_scores))


def _init_centres(
    points: DataFrame, key: str, k: int, seed: int, num_runs: int
) -> dict[int, Centres]:
    """Sample up to ``k`` centres per run, weighting points by squared distance to the nearest chosen centre."""
    centres_by_run, weighted_df = {}, points.select(
        "*", F.explode(F.lit(list(range(num_runs)))).alias("_start")
    )
    weighted_df = weighted_df.withColumn("_squared", F.lit(1.0))
    for step in range(k):
        uniform = (
            F.pmod(F.xxhash64(key, "_start", F.lit(step), F.lit(seed)), F.lit(1 << 52))
            + 1
        ) / (1 << 52)
        sampled_point = F.max_by("_point", F.log(uniform) / F.col("_squared"))
        new_centres = (
            weighted_df.filter(F.col("_squared") > 0)
            .groupBy("_start")
            .agg(sampled_point)
            .collect()
        )
        if not new_centres:
            break
        centres_by_run = {
            run_id: [*centres_by_run.get(run_id, []), point]
            for run_id, point in new_centres
        }
        weighted_df = _assign_to_centres(points, centres_by_run)
    return centres_by_run


def _run_lloyd_iterations(
    points: DataFrame, key: str, active_runs: Mapping[int, Centres]
) -> dict[int, tuple[Centres, list[Row]]]:
    """Iterate Lloyd's algorithm until each run repeats an assignment, detected by hashing each cluster's keys."""
    converged_runs, seen = {}, set()
    while active_runs:
        mean = F.expr(
            f"array({', '.join(f'avg(_point[{axis}])' for axis in range(_centres_shape(active_runs)[1]))})"
        )
        cluster_stats_df = (
            _assign_to_centres(points, active_runs)
            .groupBy("_start", "cluster_id")
            .agg(
                F.count("*").alias("size"),
                F.bit_xor(F.xxhash64(key)).alias("members"),
                F.sum("_squared").alias("cost"),
                mean.alias("mean"),
            )
        )
        centres, active_runs = active_runs, {}
        for run_id, group in groupby(
            sorted(cluster_stats_df.collect()), lambda row: row["_start"]
        ):
            clusters = {row.cluster_id: row for row in group}
            fingerprint = run_id, *(row.members for row in clusters.values())
            if fingerprint in seen:
                converged_runs[run_id] = [centres[run_id][i] for i in clusters], list(
                    clusters.values()
                )
            else:
                seen.add(fingerprint)
                active_runs[run_id] = [
                    clusters[i].mean if i in clusters else centre
                    for i, centre in enumerate(centres[run_id])
                ]
    return converged_runs


def _assign_to_centres(
    points: DataFrame, centres_by_run: Mapping[int, Centres]
) -> DataFrame:
    """Return one row per point and run (``_start``) with the nearest ``cluster_id`` and its ``_squared`` distance.

    Centres are passed as a single literal instead of inlined numbers to avoid recompiling code on each iteration.
    """
    centres_json = json.dumps(
        [
            {"_start": run_id, "_centres": centres}
            for run_id, centres in centres_by_run.items()
        ]
    )
    exploded_runs = F.inline(
        F.from_json(
            F.lit(centres_json),
            "array<struct<_start: int, _centres: array<array<double>>>>",
        )
    )
    assigned_df = points.select("*", exploded_runs).withColumn(
        "_nearest", _nearest_centre(*_centres_shape(centres_by_run))
    )
    return assigned_df.select(*points.columns, "_start", "_nearest.*")


def _nearest_centre(num_centres: int, dimensions: int) -> Column:
    def build_candidate_expr(cluster_id: int) -> str:
        squared_distance = " + ".join(
            f"pow(_point[{axis}] - _centres[{cluster_id}][{axis}], 2)"
            for axis in range(dimensions)
        )
        return f"struct({squared_distance} AS _squared, {cluster_id} AS cluster_id)"

    return F.expr(
        f"least(NULL, {', '.join(map(build_candidate_expr, range(num_centres)))})"
    )


def _centres_shape(centres_by_run: Mapping[int, Centres]) -> tuple[int, int]:
    centres = next(iter(centres_by_run.values()))
    return len(centres), len(centres[0])
