"""k-means segmentation of items in a scaled feature space.

Fitting uses MLlib's ``KMeans`` (k-means|| seeding, seed 42).  Its result is
then polished with a few Lloyd steps written as DataFrame aggregates until
the assignment is stable, so each centre is exactly the mean of its members
and no point is nearer another centre.  Empty clusters are reseeded with the
farthest points until there are min(k, distinct points) clusters.  Clusters
are renumbered by ascending centre coordinates, which makes labels stable.

Assignment to given centres is one projection: the centres are a literal
array, ``transform`` computes every squared distance and ``array_min`` over
(distance, index) structs picks the nearest, lowest index on exact ties.
Only the k centres and per-cluster sums ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.features import standardize
from slotwise.operators.ordered import join_small
from slotwise.params import CLUSTERS, SEED

Z_FEATURES = ("total_space_z", "forecast_2wk_z")
# Default centres for labelling by given centres, numbered from 0, in the
# (space z-score, forecast z-score) plane.
DEFAULT_CENTRES = ((-0.5, -0.5), (-0.5, 0.5), (0.5, -0.5), (0.5, 0.5), (2.0, 2.0), (5.0, 5.0))
# A fit has settled when no cluster's size changes and no centre moves
# farther than this.  One that takes so many steps is given up with an error.
SETTLED = 1e-9
MAX_REFINE_STEPS = 10_000


def _centre_array(centres: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("id"),
                              F.array(*[F.lit(float(v)) for v in c]).alias("xs"))
                     for i, c in enumerate(centres)])


def _nearest(points: Sequence[Column], centres: Column) -> Column:
    """(d2, id) struct of the nearest centre in an array of struct(id, xs)."""
    def sq_dist(c):
        total = None
        for j, p in enumerate(points):
            term = (p - c["xs"][j]) * (p - c["xs"][j])
            total = term if total is None else total + term
        return total
    return F.array_min(F.transform(centres, lambda c: F.struct(sq_dist(c).alias("d2"), c["id"].alias("id"))))


def assign_nearest(df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]],
                   cluster: str = "cluster", distance: str | None = "distance") -> DataFrame:
    """Label each row with the index of its nearest centre, lowest index on ties."""
    best = _nearest([F.col(f).cast("double") for f in features], _centre_array(centres))
    out = df.withColumn("_best", best).withColumn(cluster, F.col("_best.id").cast("int"))
    if distance:
        out = out.withColumn(distance, F.sqrt(F.col("_best.d2")))
    return out.drop("_best")


def assign_clusters(scaled: DataFrame, centres: Sequence[Sequence[float]] = DEFAULT_CENTRES,
                    key: str = "sku") -> DataFrame:
    return assign_nearest(scaled, Z_FEATURES, centres).select(key, *Z_FEATURES, "cluster", "distance")


def _cluster_stats(labelled: DataFrame, features: Sequence[str]) -> dict[int, tuple[int, list[float]]]:
    rows = (labelled.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f"m{j}") for j, f in enumerate(features)])
            .collect())
    return {r["cluster"]: (r["n"], [r[f"m{j}"] for j in range(len(features))]) for r in rows}


def distinct_points(points: DataFrame, features: Sequence[str], cap: int) -> int:
    """Number of distinct points, counted up to ``cap``."""
    return points.select(*features).distinct().limit(cap).count()


def refine(points: DataFrame, features: Sequence[str], centres: list[list[float]], target: int,
           max_steps: int = MAX_REFINE_STEPS) -> list[list[float]]:
    """Lloyd steps until each centre is its members' mean; keeps ``target`` clusters."""
    centres = [list(map(float, c)) for c in centres]
    sizes = None
    for _ in range(max_steps):
        labelled = assign_nearest(points, features, centres)
        stats = _cluster_stats(labelled, features)
        new = [stats[i][1] for i in sorted(stats)]
        if len(new) < target:
            missing = target - len(new)
            far = (labelled.select(*features, "distance").where(F.col("distance") > 0).distinct()
                   .orderBy(F.col("distance").desc(), *features).limit(missing).collect())
            new += [[float(r[f]) for f in features] for r in far]
            centres = new
            continue
        moved = max((max(abs(a - b) for a, b in zip(old, cur)) for old, cur in zip(centres, new)),
                    default=0.0) if len(new) == len(centres) else float("inf")
        centres, before = new, sizes
        sizes = [stats[i][0] for i in sorted(stats)]
        if moved <= SETTLED and sizes == before:
            return centres
    raise RuntimeError(f"k-means has not settled after {max_steps} steps")


def ordered_centres(centres: list[list[float]]) -> list[list[float]]:
    """Centres sorted by their coordinates, so cluster 0 has the smallest first coordinate."""
    return sorted(centres, key=lambda c: tuple(c))


def prepare_points(df: DataFrame, features: Sequence[str], key: str) -> DataFrame:
    """Points hash-spread by key, sorted, cut from lineage."""
    return (df.select(key, *features)
            .repartition(key)
            .sortWithinPartitions(key, *features)
            .checkpoint(eager=True))


def fit_centres(points: DataFrame, features: Sequence[str], k: int = CLUSTERS, seed: int = SEED,
                max_iter: int = 300, distinct: int | None = None) -> list[list[float]]:
    """Fit k-means and return the polished centres ordered by coordinates.

    ``distinct`` is the number of distinct points, if known, counted up to k
    or more.
    """
    target = min(k, distinct_points(points, features, k) if distinct is None else distinct)
    if target == 0:
        return []
    if k == 1:
        # One cluster: its centre is the mean of all points.
        start = [[float(v) for v in points.agg(*[F.avg(f) for f in features]).first()]]
    else:
        vectors = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
            points.select(*[F.col(f).cast("double").alias(f) for f in features]))
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="_features",
                       initMode="k-means||").fit(vectors)
        start = [list(map(float, c)) for c in model.clusterCenters()]
    return ordered_centres(refine(points, features, start, target))


def kmeans_fit(scaled: DataFrame, k: int = CLUSTERS, seed: int = SEED, key: str = "sku") -> DataFrame:
    """One row per fitted centre: coordinates, member count and members' squared distances."""
    points = prepare_points(scaled, Z_FEATURES, key)
    centres = fit_centres(points, Z_FEATURES, k, seed)
    spark = scaled.sparkSession
    coords = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster int, centre_space_z double, centre_forecast_z double")
    labelled = assign_nearest(points, Z_FEATURES, centres)
    sizes = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.col("distance") * F.col("distance")).alias("cost"))
    return coords.join(sizes, "cluster", "left").select(
        "cluster", "centre_space_z", "centre_forecast_z",
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"))


def spread_seeds(points: DataFrame, features: Sequence[str], count: int, seed: int, key: str) -> list[list[float]]:
    """``count`` points drawn one after another by k-means++, so that the first n of them seed a fit of n clusters."""
    row, seeds = [key, *features], []
    for turn in range(count):
        score = -F.log(_uniform(seed, turn, row))
        if seeds:
            apart = _nearest([F.col(f) for f in features], _centre_array(seeds))["d2"]
            score = F.when(apart > 0, score / apart)
        drawn = points.agg(F.min_by(F.struct(*features), score)).first()[0]
        seeds.append([float(v) for v in drawn])
    return seeds


def fit_sweep(points: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = SEED, key: str = "sku",
              max_steps: int = MAX_REFINE_STEPS) -> dict[int, tuple[list[list[float]], float]]:
    """Centres and cost of a settled k-means fit for every number of clusters in ``ks``.

    Every point is labelled for all fits at once, so a step is one job
    however many fits there are.  A fit that has lost a cluster gets the
    point farthest from its centres as a new one.
    """
    distinct = distinct_points(points, features, max(ks))
    goals = {k: min(k, distinct) for k in ks}
    seeds = spread_seeds(points, features, distinct, seed, key)
    fits, done, sizes = {k: seeds[:goal] for k, goal in goals.items() if goal}, {k: ([], 0.0) for k in ks}, {}
    columns = [F.col(f) for f in features]
    for _ in range(max_steps):
        if not fits:
            return done
        labels = [F.struct(F.lit(k).alias("fit"), _nearest(columns, _centre_array(c)).alias("best")) for k, c in fits.items()]
        labelled = points.select(*features, F.explode(F.array(*labels)).alias("label")).select(*features, "label.fit", "label.best.*")
        stats = labelled.groupBy("fit", "id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("d2").alias("cost"), F.array(*[F.avg(f) for f in features]).alias("mean"),
            F.max(F.struct("d2", *features)).alias("far")).orderBy("fit", "id").collect()
        for k in list(fits):
            own = [r for r in stats if r["fit"] == k]
            new, before = [list(r["mean"]) for r in own], sizes.get(k)
            lost = goals[k] - len(new)
            far = sorted((tuple(r["far"]) for r in own), reverse=True)[:lost]
            new += [list(map(float, point)) for apart, *point in far if apart > 0]
            sizes[k] = [r["n"] for r in own]
            if not lost and sizes[k] == before and np.abs(np.subtract(new, fits[k])).max() <= SETTLED:
                done[k] = ordered_centres(new), float(sum(r["cost"] for r in own))
                del fits[k]
            else:
                fits[k] = new
    raise RuntimeError(f"k-means has not settled after {max_steps} steps")


def kmeans_elbow(scaled: DataFrame, ks: Sequence[int] = tuple(range(1, 11)), seed: int = SEED,
                 key: str = "sku") -> DataFrame:
    """Within-cluster cost of a fit for each k, on one prepared copy of the points."""
    fits = fit_sweep(prepare_points(scaled, Z_FEATURES, key), Z_FEATURES, ks, seed, key)
    rows = [(int(k), len(fits[k][0]), fits[k][1]) for k in ks]
    return scaled.sparkSession.createDataFrame(rows, "k int, centres int, cost double")


def segment(df: DataFrame, k: int = CLUSTERS, seed: int = SEED, include_key: bool = False,
            key: str = "sku") -> DataFrame:
    """Scale space and forecast, fit k-means and label every row in place.

    With ``include_key`` the unscaled item number is a third feature, as in
    the original study; item numbers then dominate the distances.
    """
    scaled = standardize(df).withColumn("_key_feature", F.col(key).cast("double"))
    features = (("_key_feature",) if include_key else ()) + Z_FEATURES
    staged = scaled.checkpoint(eager=True)
    points = prepare_points(staged, features, key)
    centres = fit_centres(points, features, k, seed)
    labelled = assign_nearest(staged, features, centres, distance=None) if centres else \
        staged.withColumn("cluster", F.lit(None).cast("int"))
    return labelled.drop("_key_feature").withColumn("merge_status", F.lit("both"))


def squared_silhouette(labelled: DataFrame, features: Sequence[str] = Z_FEATURES,
                       cluster: str = "cluster") -> DataFrame:
    """Mean silhouette of a labelling, with squared Euclidean distance.

    With squared distances a point's mean distance to a cluster follows from
    that cluster's count, feature sums and summed squared norms, so MLlib's
    ``ClusteringEvaluator`` needs two aggregations and never pairs points.
    A point alone in its cluster scores 0.  One row: points, non-empty
    clusters and the silhouette, NULL with fewer than two clusters.
    """
    points = labelled.where(F.col(cluster).isNotNull()).select(
        F.col(cluster).cast("int").alias("_cluster"), *[F.col(f).cast("double").alias(f) for f in features])
    m = points.agg(F.count(F.lit(1)).alias("points"), F.count_distinct("_cluster").alias("clusters")).first()
    value = None
    if m["clusters"] >= 2:
        vectors = VectorAssembler(inputCols=list(features), outputCol="_features").transform(points)
        value = float(ClusteringEvaluator(featuresCol="_features", predictionCol="_cluster",
                                          metricName="silhouette",
                                          distanceMeasure="squaredEuclidean").evaluate(vectors))
    return labelled.sparkSession.createDataFrame(
        [(int(m["points"]), int(m["clusters"]), value)], "points bigint, clusters int, silhouette double")


def pca_projection(scaled: DataFrame, key: str = "sku") -> DataFrame:
    """Project the two z-score features onto their principal components.

    The 2x2 population covariance comes from one aggregate; its eigenvectors
    are signed so the largest-magnitude loading is positive.
    """
    x, y = (F.col(f) for f in Z_FEATURES)
    m = scaled.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                   F.covar_pop(x, x).alias("sxx"), F.covar_pop(y, y).alias("syy"),
                   F.covar_pop(x, y).alias("sxy")).first()
    if not m["n"]:
        return scaled.select(key, F.lit(None).cast("double").alias("pc1"),
                             F.lit(None).cast("double").alias("pc2"), F.lit(None).cast("double").alias("explained"))
    cov = np.array([[m["sxx"], m["sxy"]], [m["sxy"], m["syy"]]], dtype=float)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = []
    for j in range(2):
        v = vecs[:, j]
        lead = 0 if abs(v[0]) >= abs(v[1]) else 1
        if v[lead] < 0:
            v = -v
        comps.append(v)
    total = float(vals.sum())
    explained = float(vals[0]) / total if total > 0 else None
    cx, cy = x - F.lit(float(m["mx"])), y - F.lit(float(m["my"]))
    return scaled.select(
        key,
        (cx * F.lit(float(comps[0][0])) + cy * F.lit(float(comps[0][1]))).alias("pc1"),
        (cx * F.lit(float(comps[1][0])) + cy * F.lit(float(comps[1][1]))).alias("pc2"),
        F.lit(explained).cast("double").alias("explained"))


def cluster_profile(labelled: DataFrame, space: str = "total_space", forecast: str = "forecast_2wk",
                    key: str = "sku") -> DataFrame:
    """Per cluster: items, raw space and forecast sums, and shares of both.

    The shares divide by a sum over the at most k aggregated rows.
    """
    per = (labelled.where(F.col("cluster").isNotNull())
           .groupBy("cluster")
           .agg(F.count(key).alias("sku_count"),
                F.coalesce(F.sum(space), F.lit(0.0)).alias("total_space"),
                F.coalesce(F.sum(forecast), F.lit(0.0)).alias("forecast_2wk")))
    everything = Window.partitionBy()
    return per.select(
        "cluster", "sku_count", "total_space", "forecast_2wk",
        F.try_divide(F.col("forecast_2wk") * 100.0, F.sum("forecast_2wk").over(everything)).alias("usage_pct"),
        F.try_divide(F.col("total_space") * 100.0, F.sum("total_space").over(everything)).alias("volume_pct"))


# ---- many independent fits at once -----------------------------------------------

def _uniform(seed: int, round_: int, cols: Sequence[str]) -> Column:
    """A uniform draw in (0, 1) from a hash of the row, the seed and the round."""
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed), F.lit(round_))
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + 1.0) / float(2 ** 53 + 1)


def _centre_table(spark, centres: dict, group: str, group_type: str):
    rows = [(g, [(i, [float(v) for v in c]) for i, c in enumerate(cs)]) for g, cs in centres.items()]
    schema = f"{group} {group_type}, _centres array<struct<id:int, xs:array<double>>>"
    return spark.createDataFrame(rows, schema)


def _assign_grouped(points: DataFrame, features: Sequence[str], table: DataFrame, group: str,
                    rows: int) -> DataFrame:
    """Label points with their group's nearest centre; one table row per group, broadcast when few."""
    best = _nearest([F.col(f).cast("double") for f in features], F.col("_centres"))
    joined = join_small(points, table, group, "inner", known_rows=rows)
    return (joined.withColumn("_best", best)
            .withColumn("cluster", F.col("_best.id").cast("int"))
            .withColumn("distance", F.sqrt(F.col("_best.d2")))
            .drop("_best", "_centres"))


def fit_grouped_centres(points: DataFrame, features: Sequence[str], group: str, key: str,
                        k: int = CLUSTERS, seed: int = SEED, max_steps: int = MAX_REFINE_STEPS) -> dict:
    """Separate k-means fits for every value of ``group`` in one pass per step.

    Seeding is k-means++ with a hash-based exponential race per group (the
    row with the smallest -ln(u)/d^2 wins), so no group is ever gathered
    into one task and the draw does not depend on partitioning.  Lloyd steps
    then run for all groups together: a broadcast of every group's centres,
    one aggregation of member means per step.  Only centres reach the driver.
    Returns {group value: centres ordered by coordinates}.
    """
    spark = points.sparkSession
    group_type = points.schema[group].dataType.simpleString()
    targets = {r[group]: min(k, r["n"]) for r in
               points.select(group, *features).distinct().groupBy(group).count()
               .withColumnRenamed("count", "n").collect()}
    row_cols = [key, *features]
    first = (points.withColumn("_u", _uniform(seed, 0, row_cols))
             .groupBy(group).agg(F.min_by(F.struct(*features), F.col("_u")).alias("_p")).collect())
    centres = {r[group]: [[float(r["_p"][f]) for f in features]] for r in first}
    for round_ in range(1, k):
        open_groups = [g for g, cs in centres.items() if len(cs) < targets[g]]
        if not open_groups:
            break
        table = _centre_table(spark, {g: centres[g] for g in open_groups}, group, group_type)
        scored = _assign_grouped(points, features, table, group, len(open_groups))
        d2 = F.col("distance") * F.col("distance")
        picks = (scored.where(d2 > 0)
                 .withColumn("_score", -F.log(_uniform(seed, round_, row_cols)) / d2)
                 .groupBy(group).agg(F.min_by(F.struct(*features), F.col("_score")).alias("_p")).collect())
        for r in picks:
            centres[r[group]].append([float(r["_p"][f]) for f in features])

    sizes = None
    for _ in range(max_steps):
        table = _centre_table(spark, centres, group, group_type)
        labelled = _assign_grouped(points, features, table, group, len(centres))
        stats = (labelled.groupBy(group, "cluster")
                 .agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f"m{j}") for j, f in enumerate(features)])
                 .collect())
        new: dict = {}
        for r in sorted(stats, key=lambda r: r["cluster"]):
            new.setdefault(r[group], []).append([float(r[f"m{j}"]) for j in range(len(features))])
        short = [g for g, cs in new.items() if len(cs) < targets[g]]
        if short:
            far = (labelled.where(F.col(group).isin(*short) & (F.col("distance") > 0))
                   .groupBy(group).agg(F.max_by(F.struct(*features), F.col("distance")).alias("_p")).collect())
            for r in far:
                new[r[group]].append([float(r["_p"][f]) for f in features])
            centres = new
            continue
        moved = 0.0
        for g, cs in new.items():
            old = centres.get(g, [])
            if len(old) != len(cs):
                moved = float("inf")
                break
            moved = max([moved] + [abs(a - b) for o, c in zip(old, cs) for a, b in zip(o, c)])
        centres, before = new, sizes
        sizes = {(r[group], r["cluster"]): r["n"] for r in stats}
        if moved <= SETTLED and sizes == before:
            return {g: ordered_centres(cs) for g, cs in centres.items()}
    raise RuntimeError(f"k-means has not settled after {max_steps} steps")


def segment_groups(df: DataFrame, group: str, k: int = CLUSTERS, seed: int = SEED, key: str = "sku") -> DataFrame:
    """Scale and cluster every group (site) on its own, all groups in one set of jobs."""
    scaled = standardize(df, groups=[group]).checkpoint(eager=True)
    centres = fit_grouped_centres(scaled, Z_FEATURES, group, key, k, seed)
    if not centres:
        return scaled.withColumn("cluster", F.lit(None).cast("int"))
    table = _centre_table(scaled.sparkSession, centres, group, scaled.schema[group].dataType.simpleString())
    return _assign_grouped(scaled, Z_FEATURES, table, group, len(centres)).drop("distance")
