"""The analysis as a graph of persisted stages.

``ZoneAnalysis`` wires the operators together.  Each stage is computed on
first use and persisted, so the many queries that share a stage (the zone
table, the weights, the clustering features, the risk tiers) reuse it
within one session.  Only scalars and per-category or per-cluster
summaries reach the Spark driver.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.operators import autocorrelation, clean, clustering, geometry, indicators, kmeans, ward, weights
from zonalytics.sources import zones as zone_source
from zonalytics.session import cut_lineage
from zonalytics.sources.tables import TableSet


#: Stages that depend on the input tables alone, or on what their name says after a colon.
SHARED_STAGES = {
    "categories", "excluded", "outliers", "kept_totals", "year", "median", "rates_wide", "features", "zone_table", "measures",
    "spatial_zone_ids", "queen", "islands", "scheme",
}


@dataclass(frozen=True)
class AnalysisConfig:
    """Parameters of one run; defaults are those of the original analysis."""

    year: int | None = None
    per: float = 100_000.0
    permutations: int = 999
    alpha: float = 0.05
    seed: int = 42
    knn_k: int = 4
    ks: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8)
    min_k: int = 3
    kmeans_starts: int = 10
    dbscan_eps: float = 1.0
    dbscan_min_samples: int = 2
    dbscan_sweep: tuple[float, ...] = (0.5, 0.8, 1.0, 1.2, 1.5)
    forest_trees: int = 200
    forest_depth: int = 5
    spatial_trees: int = 100
    spatial_depth: int = 4
    min_train: int = 5
    min_train_classes: int = 2


@dataclass
class ZoneAnalysis:
    """Lazily computed, persisted stages of one analysis over one table set."""

    tables: TableSet
    config: AnalysisConfig = field(default_factory=AnalysisConfig)
    _stages: dict[str, Any] = field(default_factory=dict)
    _lock: threading.RLock = field(default_factory=threading.RLock)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def with_parameters(self, **changes: Any) -> ZoneAnalysis:
        """An analysis of the same input files with other parameters; stages that don't depend on them are shared."""
        with self._lock:
            shared = {name: value for name, value in self._stages.items() if name.split(":")[0] in SHARED_STAGES}
        return ZoneAnalysis(self.tables, replace(self.config, **changes), shared)

    def stage(self, name: str, build: Callable[[], Any], persist: bool = True) -> Any:
        with self._lock:
            if name not in self._stages:
                value = build()
                if persist and isinstance(value, DataFrame):
                    # A reliable checkpoint both survives lost executors and
                    # keeps later plans small: they start from this table.
                    value = cut_lineage(value)
                self._stages[name] = value
            return self._stages[name]

    # ---- reference lists -------------------------------------------------
    @property
    def categories(self) -> list[str]:
        return self.stage("categories", lambda: clean.tracked_categories(self.tables.catalog))

    @property
    def excluded(self) -> list[str]:
        return self.stage("excluded", lambda: clean.excluded_zones(self.tables.exclusions))

    @property
    def outliers(self) -> list[str]:
        return self.stage("outliers", lambda: clean.excluded_zones(self.tables.exclusions, ["outlier"]))

    @property
    def rate_columns(self) -> list[str]:
        return [indicators.rate_col(c) for c in self.categories]

    # ---- incidents ---------------------------------------------------------
    @property
    def kept_totals(self) -> DataFrame:
        """(year, zone, category, total, n_rows) of kept rows; the one fact shuffle."""
        return self.stage(
            "kept_totals", lambda: clean.kept_totals(self.tables.incidents, self.categories, self.excluded)
        )

    @property
    def year(self) -> int | None:
        if self.config.year is not None:
            return self.config.year
        return self.stage("year", lambda: clean.latest_year(self.kept_totals), persist=False)

    @property
    def population_median(self) -> float | None:
        return self.stage("median", lambda: indicators.population_median(self.tables.population), persist=False)

    def rates_wide(self, year: int | None = None) -> DataFrame:
        y = self.year if year is None else year
        return self.stage(
            f"rates_wide:{y}",
            lambda: indicators.zone_rates_wide(
                self.kept_totals.where(F.col("year") == F.lit(y)),
                self.tables.population,
                self.categories,
                self.population_median,
            ),
        )

    def rates_long(self, year: int | None = None) -> DataFrame:
        y = self.year if year is None else year
        return indicators.zone_rates_long(self.rates_wide(y), self.categories, y)

    # ---- zones ---------------------------------------------------------------
    @property
    def features(self) -> DataFrame:
        """Every polygon feature with folded name, parsed geometry and usability."""
        return self.stage(
            "features",
            lambda: zone_source.usable_geometries(zone_source.zone_features(self.tables.shapes)),
        )

    @property
    def kept_features(self) -> DataFrame:
        """Features whose folded name is not an outlier zone (null names stay)."""
        f = self.features
        return f.where(F.col("zone").isNull() | ~F.col("zone").isin(self.outliers))

    def zone_table(self, year: int | None = None) -> DataFrame:
        """Wide zone table: totals, population, rates, scaled rates and the index."""
        y = self.year if year is None else year
        return self.stage(
            f"zone_table:{y}",
            lambda: indicators.composite_index(
                indicators.attach_zones(
                    self.kept_features.select("zone_id", "zone"), self.rates_wide(y), self.categories
                ),
                self.categories,
            ),
        )

    def indicator_table(self, year: int | None = None) -> DataFrame:
        return indicators.long_indicators(self.zone_table(year), self.categories)

    # ---- geometry and weights ------------------------------------------------
    @property
    def measures(self) -> DataFrame:
        """Projected area and centroids of every usable feature."""
        return self.stage("measures", lambda: geometry.zone_geometry_measures(self.features))

    @property
    def spatial_features(self) -> DataFrame:
        """Kept features (outliers dropped) with a usable geometry."""
        return self.kept_features.where(F.col("usable"))

    @property
    def spatial_zone_ids(self) -> DataFrame:
        return self.stage("spatial_zone_ids", lambda: self.spatial_features.select("zone_id"))

    @property
    def queen(self) -> DataFrame:
        return self.stage("queen", lambda: weights.queen_neighbors(self.spatial_features))

    @property
    def islands(self) -> DataFrame:
        return self.stage("islands", lambda: weights.islands(self.spatial_zone_ids, self.queen))

    @property
    def knn(self) -> DataFrame:
        return self.stage(
            "knn",
            lambda: weights.knn_neighbors(
                self.measures.join(self.spatial_zone_ids, "zone_id", "left_semi"), self.config.knn_k
            ),
        )

    @property
    def scheme(self) -> str:
        return self.stage("scheme", lambda: "queen" if self.islands.isEmpty() else "knn", persist=False)

    @property
    def weights(self) -> DataFrame:
        """Row-standardised analysis graph: Queen, or KNN for all when any island exists."""

        def build() -> DataFrame:
            edges = self.queen if self.scheme == "queen" else self.knn.select("src", "dst")
            return weights.row_standardize(edges).withColumn("scheme", F.lit(self.scheme))

        return self.stage("weights", build)

    # ---- autocorrelation -----------------------------------------------------
    @property
    def variables(self) -> list[str]:
        """Tested variables: the composite index, then each category's rate."""
        return ["composite_index"] + list(self.categories)

    @property
    def spatial_values(self) -> DataFrame:
        """(zone_id, y) for the zones of the weights: index and rates as one vector."""

        def build() -> DataFrame:
            zt = self.zone_table()
            cols = [F.col("composite_index")] + [F.col(indicators.rate_col(c)) for c in self.categories]
            return zt.join(self.spatial_zone_ids, "zone_id", "left_semi").select(
                "zone_id", F.array(*[c.cast("double") for c in cols]).alias("y")
            )

        return self.stage("spatial_values", build)

    @property
    def moran(self) -> DataFrame:
        """Global Moran's I with its permutation test, one row per variable."""
        return self.stage(
            "moran",
            lambda: autocorrelation.moran_permutation_test(
                self.spatial_values,
                self.weights,
                self.variables,
                self.config.permutations,
                self.config.alpha,
                self.config.seed,
            ),
        )

    @property
    def moran_observed(self) -> DataFrame:
        return self.stage(
            "moran_observed", lambda: autocorrelation.moran_global(self.spatial_values, self.weights, self.variables)
        )

    @property
    def local_statistics(self) -> DataFrame:
        """(zone_id, variable, lisa_i, quadrant) for every variable, without a test."""
        return self.stage(
            "local_statistics", lambda: autocorrelation.lisa(self.spatial_values, self.weights, self.variables)
        )

    @property
    def local_moran(self) -> DataFrame:
        """(zone_id, variable, lisa_i, quadrant, lisa_p, hotspot) for every variable."""

        def build() -> DataFrame:
            stats = self.local_statistics
            pvals = autocorrelation.lisa_permutation_test(
                self.spatial_values, self.weights, self.variables, self.config.permutations, self.config.seed
            )
            joined = stats.join(pvals, ["zone_id", "variable"], "left")
            return joined.withColumn(
                "hotspot", autocorrelation.hotspot_label(F.col("quadrant"), F.col("lisa_p"), self.config.alpha)
            )

        return self.stage("local_moran", build)

    # ---- clustering ------------------------------------------------------------
    @property
    def cluster_columns(self) -> list[str]:
        return self.rate_columns + ["centroid_x", "centroid_y"]

    @property
    def forest_columns(self) -> list[str]:
        return self.rate_columns + ["area_km2", "composite_index"]

    @property
    def zone_attributes(self) -> DataFrame:
        """Zone table with centroid and area attached (null for unusable shapes)."""
        return self.stage(
            "zone_attributes",
            lambda: self.zone_table().join(
                self.measures.select("zone_id", "centroid_x", "centroid_y", "area_km2"), "zone_id", "left"
            ),
        )

    @property
    def cluster_points(self) -> DataFrame:
        """(zone_id, raw, features): z-scored rates and projected centroid."""
        return self.stage("cluster_points", lambda: clustering.standardize(self.zone_attributes, self.cluster_columns))

    @property
    def forest_points(self) -> DataFrame:
        """(zone_id, raw, features): z-scored rates, area and index."""
        return self.stage("forest_points", lambda: clustering.standardize(self.zone_attributes, self.forest_columns))

    @property
    def distinct_points(self) -> int:
        return self.stage("distinct_points", lambda: self.cluster_points.select("features").distinct().count(), persist=False)

    @property
    def kmeans_models(self) -> dict:
        """k -> (inertia, centres) for every swept k (and the chosen one)."""

        def build():
            ks = [k for k in self.config.ks if k < self.distinct_points]
            runs = kmeans.KMeansRuns(
                self.cluster_points, len(self.cluster_columns), ks, self.config.kmeans_starts, self.config.seed
            )
            return runs.best()

        return self.stage("kmeans_models", build, persist=False)

    def kmeans_fit(self, k: int) -> DataFrame:
        """(zone_id, cluster) of the best start for k."""

        def build() -> DataFrame:
            models = self.kmeans_models
            if k in models:
                centres = models[k][1]
            else:
                centres = kmeans.KMeansRuns(
                    self.cluster_points, len(self.cluster_columns), [k], self.config.kmeans_starts, self.config.seed
                ).best()[k][1]
            return kmeans.kmeans_labels(self.cluster_points, centres)

        return self.stage(f"kmeans:{k}", build)

    @property
    def sweep(self) -> DataFrame:
        """(k, inertia, silhouette) for each k below the number of distinct points."""

        def build() -> DataFrame:
            models = self.kmeans_models
            ks = sorted(models)
            if not ks:
                return self.spark.createDataFrame([], "k int, inertia double, silhouette double")
            labelled = [self.kmeans_fit(k).withColumn("k", F.lit(k)) for k in ks]
            all_labels = labelled[0]
            for lab in labelled[1:]:
                all_labels = all_labels.unionByName(lab)
            sil = clustering.silhouette(self.cluster_points, all_labels, ["k"])
            means = sil.groupBy("k").agg(F.avg("silhouette").alias("silhouette"))
            inert = self.spark.createDataFrame([(k, float(models[k][0])) for k in ks], "k int, inertia double")
            return inert.join(means, "k").select(F.col("k").cast("int").alias("k"), "inertia", "silhouette")

        return self.stage("sweep", build)

    @property
    def chosen_k(self) -> DataFrame:
        return self.stage("chosen_k", lambda: clustering.select_k(self.sweep, self.config.min_k))

    @property
    def k(self) -> int:
        return self.stage("k", lambda: self.chosen_k.collect()[0]["k"], persist=False)

    @property
    def kmeans_labels(self) -> DataFrame:
        return self.kmeans_fit(self.k)

    @property
    def silhouettes(self) -> DataFrame:
        return self.stage(
            "silhouettes",
            lambda: clustering.silhouette(self.cluster_points, self.kmeans_labels),
        )

    @property
    def profiles(self) -> DataFrame:
        return self.stage(
            "profiles", lambda: clustering.cluster_profiles(self.zone_table(), self.kmeans_labels, self.rate_columns)
        )

    @property
    def tiers(self) -> DataFrame:
        """(zone_id, cluster, risk_tier)."""
        return self.stage("tiers", lambda: clustering.risk_tiers(self.kmeans_labels, self.profiles))

    def dbscan(self, eps: float | None = None) -> DataFrame:
        e = self.config.dbscan_eps if eps is None else eps
        return self.stage(
            f"dbscan:{e}",
            lambda: clustering.dbscan(self.cluster_points, e, self.config.dbscan_min_samples),
        )

    @property
    def ward_tree(self) -> DataFrame:
        return self.stage("ward_tree", lambda: ward.ward_linkage(self.cluster_points))

    # ---- classification ----------------------------------------------------------
    @property
    def model_frame(self):
        """((zone_id, features, code, risk_tier), tier names) for the forests."""
        from zonalytics.operators import classification

        def build():
            coded, names = classification.label_codes(self.tiers)
            frame = self.forest_points.select("zone_id", "features").join(
                coded.select("zone_id", "risk_tier", "code"), "zone_id"
            )
            return cut_lineage(frame), names

        return self.stage("model_frame", build, persist=False)

    def _forest(self, folds: DataFrame, trees: int, depth: int, score_training: bool = True):
        from zonalytics.operators.forest import BatchedForest

        frame, names = self.model_frame
        forest = BatchedForest(
            frame, folds, len(self.forest_columns), len(names), trees, depth, self.config.seed, score_training=score_training
        )
        return forest.fit()

    def _left_out_scores(self, without: DataFrame, trees: int, depth: int, score_training: bool = True) -> DataFrame:
        from zonalytics.operators.forest import left_out_scores

        frame, names = self.model_frame
        return left_out_scores(
            frame, without, len(self.forest_columns), len(names), trees, depth, self.config.seed, score_training=score_training
        )

    @property
    def forest(self):
        """(predictions, importances) of the balanced forest fitted on every zone."""
        from zonalytics.operators import classification
        from zonalytics.operators.forest import all_zone_fold

        def build():
            frame, names = self.model_frame
            fitted = self._forest(all_zone_fold(frame), self.config.forest_trees, self.config.forest_depth)
            pred = fitted.predictions().join(frame.select("zone_id", "risk_tier"), "zone_id").select(
                "zone_id", "risk_tier", classification.decode(F.col("pred"), names).alias("predicted_tier")
            )
            cols = self.forest_columns
            imp = fitted.importances().collect()
            ranked = sorted(((cols[r["feature"]], float(r["importance"])) for r in imp), key=lambda fv: (fv[1], fv[0]))
            rows = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
            return cut_lineage(pred), rows

        return self.stage("forest", build, persist=False)

    @property
    def loo_predictions(self) -> DataFrame:
        """``loo`` with the codes of each zone's tier and of the one predicted for it."""

        def build() -> DataFrame:
            frame, _ = self.model_frame
            alone = frame.select("zone_id", F.array().cast("array<bigint>").alias("without"))
            scores = self._left_out_scores(alone, self.config.forest_trees, self.config.forest_depth)
            hit = (F.col("pred") == F.col("code")).cast("double")
            return scores.select(
                F.col("fold").alias("zone_id"), "code", "pred", hit.alias("test_accuracy"), hit.alias("test_f1_macro"), "train_accuracy"
            )

        return self.stage("loo_predictions", build)

    @property
    def loo(self) -> DataFrame:
        """(zone_id, test_accuracy, test_f1_macro, train_accuracy) of every left-out zone."""
        return self.loo_predictions.drop("code", "pred")

    @property
    def folds(self) -> DataFrame:
        from zonalytics.operators import classification

        return self.stage(
            "folds",
            lambda: classification.spatial_folds(
                self.zone_table().select("zone_id"), self.tiers, self.weights, self.config.min_train,
                self.config.min_train_classes,
            ),
        )

    @property
    def spatial_cv(self) -> DataFrame:
        from zonalytics.operators import classification

        def build() -> DataFrame:
            frame, names = self.model_frame
            beside = self.weights.groupBy(F.col("src").alias("zone_id")).agg(F.collect_list("dst").alias("without"))
            kept = self.folds.where(F.col("kept")).select("zone_id").join(beside, "zone_id", "left").select(
                "zone_id", F.coalesce("without", F.array().cast("array<bigint>")).alias("without")
            )
            scores = self._left_out_scores(kept, self.config.spatial_trees, self.config.spatial_depth, score_training=False)
            scored = cut_lineage(scores).withColumnRenamed("fold", "zone_id").join(frame.select("zone_id", "risk_tier"), "zone_id")
            hits = scored.select(
                "zone_id",
                "risk_tier",
                classification.decode(F.col("pred"), names).alias("predicted_tier"),
                (F.col("pred") == F.col("code")).cast("int").alias("hit"),
            )
            acc = hits.agg(F.avg("hit").alias("a")).collect()[0]["a"]
            return hits.withColumn("accuracy_spatial", F.lit(acc).cast("double"))

        return self.stage("spatial_cv", build)

    @property
    def block_cv(self) -> DataFrame:
        """(zone_id, block, n_train, risk_tier, predicted_tier, hit) of every zone in a kept block."""
        from zonalytics.operators import classification

        def build() -> DataFrame:
            frame, names = self.model_frame
            tiers = frame.select("zone_id", "risk_tier")
            centroids = self.measures.select("zone_id", "centroid_lon", "centroid_lat")
            blocks = cut_lineage(classification.spatial_blocks(tiers.join(centroids, "zone_id", "left")))
            members = classification.block_folds(blocks, self.weights)
            sizes = members.where("train").join(tiers, "zone_id").groupBy("fold").agg(
                F.count(F.lit(1)).alias("n_train"), F.count_distinct("risk_tier").alias("n_tiers")
            )
            kept = cut_lineage(
                sizes.where((F.col("n_train") >= self.config.min_train) & (F.col("n_tiers") >= self.config.min_train_classes))
            )
            members = cut_lineage(members.join(kept.select("fold"), "fold", "left_semi"))
            fitted = self._forest(members, self.config.forest_trees, self.config.forest_depth, score_training=False)
            scored = fitted.predictions().where(~F.col("train")).join(tiers, "zone_id").join(kept, "fold")
            return scored.select(
                "zone_id",
                F.col("fold").cast("int").alias("block"),
                "n_train",
                "risk_tier",
                classification.decode(F.col("pred"), names).alias("predicted_tier"),
                (F.col("pred") == F.col("code")).cast("int").alias("hit"),
            )

        return self.stage("block_cv", build)

    @property
    def cv_summary(self) -> DataFrame:
        def build() -> DataFrame:
            loo = self.loo
            parts = [
                loo.select(F.lit(name).alias("score"), F.col(col).alias("v"))
                for name, col in (
                    ("loo_test_accuracy", "test_accuracy"),
                    ("loo_test_f1_macro", "test_f1_macro"),
                    ("loo_train_accuracy", "train_accuracy"),
                )
            ]
            parts.append(self.spatial_cv.select(F.lit("spatial_accuracy").alias("score"), F.col("hit").cast("double").alias("v")))
            allv = parts[0]
            for p in parts[1:]:
                allv = allv.unionByName(p)
            return allv.groupBy("score").agg(
                F.count(F.lit(1)).alias("n_folds"), F.avg("v").alias("mean"), F.coalesce(F.stddev_pop("v"), F.lit(0.0)).alias("std")
            )

        return self.stage("cv_summary", build)


_CACHE: dict[tuple[str, str, AnalysisConfig], tuple[int, ZoneAnalysis]] = {}
_CACHE_LOCK = threading.Lock()


def analysis_for(spark: SparkSession, root: str, config: AnalysisConfig = AnalysisConfig()) -> ZoneAnalysis:
    """The shared analysis of ``root`` with these parameters in this Spark application.

    It is made anew when a file of the input tables is added, removed or
    written again.  One that was made goes on with the files it began with.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"), config)
    tables = TableSet(spark, root)
    version = tables.version()
    with _CACHE_LOCK:
        if key not in _CACHE or _CACHE[key][0] != version:
            tables.list_files()
            _CACHE[key] = version, ZoneAnalysis(tables, config)
        return _CACHE[key][1]
