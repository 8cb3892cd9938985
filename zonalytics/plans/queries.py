"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as
``<name>.parquet``, or an analysis with parameters of its own from
``begin_analysis``.  Jobs share one ``ZoneAnalysis`` per folder, state of its files
and Spark application, so stages are computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalytics.functions.numeric import round_half_even
from zonalytics.operators import clean, indicators
from zonalytics.plans.analysis import AnalysisConfig, ZoneAnalysis, analysis_for
from zonalytics.session import cut_lineage, write_table, write_tables

#: A folder of input tables, or an analysis begun with ``begin_analysis``.
Tables = str | ZoneAnalysis


def begin_analysis(spark: SparkSession, tables_dir: str, **parameters) -> ZoneAnalysis:
    """An analysis with parameters of ``AnalysisConfig``, for use in place of a folder in every job.

    Its jobs all see the input files that are there now.
    """
    return analysis_for(spark, tables_dir, AnalysisConfig(**parameters))


def _a(spark: SparkSession, tables: Tables) -> ZoneAnalysis:
    """The analysis that a job works on; a job looks it up once and hands it on to the jobs it calls."""
    return tables if isinstance(tables, ZoneAnalysis) else analysis_for(spark, tables)


# ---- cleaning ---------------------------------------------------------------


def clean_incidents(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Cleaned incident rows, written as a table and read back."""
    a = _a(spark, tables_dir)
    cleaned = clean.clean_incidents(a.tables.incidents, a.categories, a.excluded)
    return write_table(cleaned, "clean_incidents")


def zone_key_folding(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return clean.zone_key_folding(_a(spark, tables_dir).tables.incidents)


def category_normalization(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    return clean.category_normalization(a.tables.incidents, a.tables.catalog)


def quantity_coercion(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return clean.quantity_coercion(_a(spark, tables_dir).tables.incidents)


def distinct_years(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return clean.distinct_years(_a(spark, tables_dir).tables.incidents)


def category_frequency(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Twenty most frequent raw offence texts by row count."""
    return clean.value_counts(_a(spark, tables_dir).tables.incidents, "category", "raw_category", top=20)


def kept_category_frequency(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Rows and quantity of each tracked category among kept rows, all years."""
    a = _a(spark, tables_dir)
    return a.kept_totals.groupBy("category").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("total").alias("total")
    )


def zone_category_totals(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    return a.kept_totals.where(F.col("year").isNotNull()).select(
        F.col("year").cast("int").alias("year"), "zone", "category", "total", F.col("n_rows").cast("bigint").alias("n_rows")
    )


def latest_year(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    y = a.year
    return (
        a.kept_totals.where(F.col("year") == F.lit(y))
        .agg(F.sum("n_rows").cast("bigint").alias("n_rows"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"))
        .select(F.lit(y).cast("int").alias("year"), "n_rows", "total")
    )


def profile_incidents(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    cleaned = clean.clean_incidents(a.tables.incidents, a.categories, a.excluded)
    return clean.profile_table(a.tables.incidents, cleaned)


# ---- rates and the zone table -------------------------------------------------


def zone_category_rates(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).rates_long()


def smoothed_rates(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Latest-year rates of every zone and category, drawn towards the neighbourhood's where few people live."""
    from zonalytics.operators.smoothing import smoothed_rates as smooth

    a = _a(spark, tables_dir)
    named = a.spatial_features.where("zone != ''").select("zone_id", "zone")
    peopled = indicators.attach_population(named, a.tables.population, a.population_median)
    totals = a.rates_wide().select("zone", *[indicators.total_col(c) for c in a.categories])
    cells = F.array(*[F.struct(F.lit(c).alias("category"), F.coalesce(indicators.total_col(c), F.lit(0.0)).alias("total")) for c in a.categories])
    return smooth(peopled.join(totals, "zone", "left").select("zone_id", "population", F.inline(cells)), a.weights)


def rate_trends(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Whether the rates of every zone and category rise or fall over the years before the latest.

    The population and rate of every single year are written to the table
    ``yearly_rates`` beside the result's own.
    """
    from zonalytics.operators import trends

    a = _a(spark, tables_dir)
    totals = a.kept_totals.where(F.col("year") < F.lit(a.year))
    years = sorted(r["year"] for r in totals.select("year").distinct().collect())
    if not years:
        schema = "zone string, category string, n_years int, first_rate double, last_rate double, slope double, s int, p double, trend string"
        return spark.createDataFrame([], schema)
    population = cut_lineage(trends.yearly_population(a.tables.figures, years))
    rates = cut_lineage(trends.yearly_rates(totals, population, a.categories, years))
    return write_tables(rate_trends=trends.rate_trends(rates), yearly_rates=rates)


def nowcast_late_reports(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Incidents of every month known by now, and how many there will be once late reports are in."""
    from zonalytics.operators.reports import nowcast

    a = _a(spark, tables_dir)
    return nowcast(a.tables.incidents, a.categories, a.excluded)


def near_repeat_test(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Whether incidents follow each other in the same or a neighbouring zone more often than by chance."""
    from zonalytics.operators import reports

    a = _a(spark, tables_dir)
    # Of several polygons with one name, the first stands for all its incidents.
    places = a.spatial_features.groupBy("zone").agg(F.min("zone_id").alias("place"))
    days = reports.count_current(a.tables.incidents, a.categories, a.excluded, day=reports.utc_day(F.col("reported_at")))
    days = days.join(places, "zone").select("category", "place", "day", "n")
    return reports.near_repeats(days, a.queen.select("src", "dst"), a.categories)


def population_lookup(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).rates_wide().select("zone", "population", "population_imputed")


def category_pivot(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    return a.rates_wide().select("zone", *[indicators.total_col(c) for c in a.categories])


def zone_indicator_table(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Totals, rates and index of every zone and category.

    Zones that fail the join of data and polygons are written to the table
    ``unmatched_zones`` beside the result's own.
    """
    a = _a(spark, tables_dir)
    columns = ["zone_id", "zone", "category", "total", "population", "rate", "scaled", "composite_index"]
    return write_tables(zone_indicators=a.indicator_table().select(*columns), unmatched_zones=unmatched_zone_keys(spark, a))


def unmatched_zone_keys(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    return indicators.unmatched_zones(a.kept_features.select("zone_id", "zone"), a.rates_wide(), a.categories)


def repair_zone_names(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """The zone probably meant by each incident or population name that matches no polygon."""
    from zonalytics.functions.text import fold_udf
    from zonalytics.operators.names import nearest_names

    a = _a(spark, tables_dir)
    named = F.col("name").isNotNull() & (F.col("name") != "")
    targets = a.kept_features.select(F.col("zone").alias("name")).where(named).distinct()
    incidents = a.kept_totals.groupBy(F.col("zone").alias("name")).agg(F.sum("total").alias("quantity"))
    population = a.tables.population.select(fold_udf("zone").alias("name")).where(named & ~F.col("name").isin(a.excluded))
    sources = incidents.select(F.lit("incidents").alias("origin"), "name", "quantity").union(
        population.distinct().select(F.lit("population"), "name", F.lit(None).cast("double"))
    )
    sources = write_table(sources.join(targets, "name", "left_anti"), "unmatched_names")
    found = nearest_names(sources.select("name").distinct(), targets)
    return sources.join(found, "name").select("origin", "name", "n_nearest", "suggestion", "distance", "quantity")


def distinct_zones(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    incidents = a.rates_wide().select(F.lit("incidents").alias("source"), "zone")
    polygons = a.features.where(F.col("zone").isNotNull()).select(F.lit("polygons").alias("source"), "zone").distinct()
    return incidents.unionByName(polygons).orderBy("source", "zone")


def minmax_scaled_rates(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    return a.indicator_table().select("zone_id", "category", "rate", "min_rate", "max_rate", "scaled")


def zero_data_zones(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    first = indicators.rate_col(a.categories[0])
    return a.zone_table().where(F.col(first) == 0.0).select("zone_id", "zone", "has_data")


def top_zones(zones: DataFrame, categories: Sequence[str], n: int = 10, places: int = 3) -> DataFrame:
    """Top ``n`` zones by composite index (ties by zone_id) with rounded rates."""
    top = zones.orderBy(F.desc("composite_index"), F.asc("zone_id")).limit(n)
    w = Window.orderBy(F.desc("composite_index"), F.asc("zone_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "zone_id",
        "zone",
        "composite_index",
        *[round_half_even(indicators.rate_col(c), places).alias(indicators.rate_col(c)) for c in categories],
    )


def top_zones_by_index(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    return top_zones(a.zone_table(), a.categories)


def yearly_composite_index(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Composite index of every polygon for each year with kept rows."""
    a = _a(spark, tables_dir)
    years = [r["year"] for r in a.kept_totals.where(F.col("year").isNotNull()).select("year").distinct().collect()]
    if not years:
        return spark.createDataFrame([], "year int, zone_id bigint, zone string, composite_index double")
    return indicators.yearly_composite(
        a.kept_features.select("zone_id", "zone"),
        a.kept_totals,
        a.tables.population,
        a.categories,
        a.population_median,
        sorted(years),
    )


# ---- geometry and weights -----------------------------------------------------


def usable_geometries(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).features.select("zone_id", "usable", "reason")


def reproject_zones(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    from zonalytics.operators.geometry import vertex_table

    return vertex_table(_a(spark, tables_dir).features)


def zone_centroids(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).measures.select("zone_id", "centroid_x", "centroid_y", "centroid_lon", "centroid_lat")


def zone_areas(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).measures.select("zone_id", "area_km2")


def queen_neighbors(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).queen


def row_standardized_weights(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    from zonalytics.operators.weights import row_standardize

    return row_standardize(_a(spark, tables_dir).queen)


def island_zones(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).islands


def knn_neighbors(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).knn


def spatial_weights(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).weights.select("src", "dst", "weight", "scheme")


def weights_summary(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    n = a.spatial_zone_ids.count()
    edges = a.queen.count()
    isl = a.islands.count()
    return spark.createDataFrame(
        [(n, edges, edges / n if n else None, 100.0 * edges / (n * n) if n else None, isl)],
        "n bigint, edges bigint, mean_neighbors double, pct_nonzero double, islands bigint",
    )


def spatial_lag(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    from zonalytics.operators.weights import spatial_lag as lag_of

    a = _a(spark, tables_dir)
    values = a.zone_table().select("zone_id", "composite_index")
    lag = lag_of(values, a.weights, "composite_index")
    return values.join(lag, "zone_id").select("zone_id", "composite_index", "lag")


# ---- autocorrelation -----------------------------------------------------------


def moran_global(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).moran_observed.where(F.col("variable") == "composite_index").select(
        "n", "s0", "moran_i", "expected_i"
    )


def moran_permutation_test(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).moran.where(F.col("variable") == "composite_index").select(
        "moran_i", "expected_i", "p", "z", "significant", "sign"
    )


def moran_by_category(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).moran.where(F.col("variable") != "composite_index").select(
        F.col("variable").alias("category"), "moran_i", "p", "z", F.coalesce("significant", F.lit(False)).alias("significant")
    )


def defined_category_statistics(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return moran_by_category(spark, tables_dir).where(F.col("moran_i").isNotNull())


def rates_with_category_moran(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    stats = moran_by_category(spark, a).select("category", "moran_i", "significant")
    return a.indicator_table().select("zone_id", "category", "rate").join(F.broadcast(stats), "category", "left").select(
        "zone_id", "category", "rate", "moran_i", "significant"
    )


def moran_scatter(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    from zonalytics.operators.autocorrelation import moran_scatter as scatter

    a = _a(spark, tables_dir)
    values = a.spatial_values.select("zone_id", F.array(F.col("y")[0]).alias("y"))
    return scatter(values, a.weights)


def _local(spark: SparkSession, tables_dir: Tables, variable: str | None = "composite_index") -> DataFrame:
    lm = _a(spark, tables_dir).local_moran
    if variable is None:
        return lm.where(F.col("variable") != "composite_index")
    return lm.where(F.col("variable") == variable)


def local_moran(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    stats = _a(spark, tables_dir).local_statistics
    return stats.where(F.col("variable") == "composite_index").select("zone_id", "lisa_i", "quadrant")


def local_moran_pvalues(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _local(spark, tables_dir).select("zone_id", "lisa_p")


def hotspot_classes(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _local(spark, tables_dir).select("zone_id", "quadrant", "lisa_p", "hotspot")


def category_hotspots(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _local(spark, tables_dir, None).select(
        F.col("variable").alias("category"), "zone_id", "lisa_i", "quadrant", "lisa_p", "hotspot"
    )


def hotspot_analysis(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Zone table with the local statistic, p-value and hotspot class of the index.

    The index's global Moran statistic and its test are written to the table
    ``global_moran`` beside the result's own.
    """
    a = _a(spark, tables_dir)
    local = _local(spark, a)
    zt = a.zone_table().select("zone_id", "zone", "composite_index")
    hotspots = zt.join(local, "zone_id").select(
        "zone_id",
        "zone",
        "composite_index",
        "lisa_i",
        "quadrant",
        "lisa_p",
        (F.col("lisa_p") < F.lit(a.config.alpha)).alias("lisa_significant"),
        "hotspot",
    )
    return write_tables(hotspots=hotspots, global_moran=moran_permutation_test(spark, a))


def hotspot_history(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Hotspot class of every zone in every year, and for how many years it has lasted.

    The years are tested together, as variables of one local Moran analysis.
    """
    from zonalytics.operators import autocorrelation

    a = _a(spark, tables_dir)
    index = yearly_composite_index(spark, a).join(a.spatial_zone_ids, "zone_id", "left_semi")
    index = write_table(index.select("year", "zone_id", "composite_index"), "yearly_index")
    years = sorted(r["year"] for r in index.select("year").distinct().collect())
    if not years:
        return spark.createDataFrame(
            [],
            "year int, zone_id bigint, composite_index double, lisa_i double, quadrant string, lisa_p double, hotspot string, streak int",
        )
    names = [str(y) for y in years]
    wide = index.groupBy("zone_id").pivot("year", years).agg(F.first("composite_index"))
    values = write_table(wide.select("zone_id", F.array(*names).alias("y")), "yearly_index_values")
    stats = autocorrelation.lisa(values, a.weights, names)
    tests = autocorrelation.lisa_permutation_test(values, a.weights, names, a.config.permutations, a.config.seed)
    local = stats.join(tests, ["zone_id", "variable"], "left").withColumn("year", F.col("variable").cast("int"))
    label = autocorrelation.hotspot_label(F.col("quadrant"), F.col("lisa_p"), a.config.alpha)
    history = index.join(local, ["year", "zone_id"], "left").withColumn("hotspot", label)
    return autocorrelation.with_streaks(history).select(
        "year", "zone_id", "composite_index", "lisa_i", "quadrant", "lisa_p", "hotspot", "streak"
    )


# ---- clustering ------------------------------------------------------------------


def standardized_features(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    parts = []
    for name, points, cols in (
        ("cluster", a.cluster_points, a.cluster_columns),
        ("forest", a.forest_points, a.forest_columns),
    ):
        cells = F.array(
            *[
                F.struct(F.lit(c).alias("feature"), F.col("raw")[i].alias("raw"), F.col("features")[i].alias("standardized"))
                for i, c in enumerate(cols)
            ]
        )
        parts.append(points.select("zone_id", F.lit(name).alias("feature_set"), F.inline(cells)))
    return parts[0].unionByName(parts[1])


def kmeans_zones(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).kmeans_labels.select("zone_id", "cluster")


def silhouette_score(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    sil = _a(spark, tables_dir).silhouettes
    mean = sil.agg(F.avg("silhouette").alias("m")).collect()[0]["m"]
    return sil.select("zone_id", "cluster", "silhouette", F.lit(mean).cast("double").alias("mean_silhouette"))


def kmeans_sweep(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).sweep


def select_k(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).chosen_k


def cluster_profiles(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    profiles = _a(spark, tables_dir).profiles
    means = [c for c in profiles.columns if c.startswith("mean_")]
    return profiles.select(F.col("cluster").cast("int").alias("cluster"), F.col("n_zones").cast("bigint").alias("n_zones"), *means)


def risk_tiers(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).tiers


def k_distance(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    from zonalytics.operators.clustering import k_distance as kdist

    a = _a(spark, tables_dir)
    return kdist(a.cluster_points, 3)


def dbscan_zones(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).dbscan().select("zone_id", "cluster")


def dbscan_sweep(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    rows = []
    for eps in a.config.dbscan_sweep:
        r = a.dbscan(eps).agg(
            F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("c"),
            F.count_if(F.col("cluster") < 0).alias("noise"),
        ).collect()[0]
        rows.append((float(eps), r["c"], r["noise"]))
    return spark.createDataFrame(rows, "eps double, n_clusters bigint, n_noise bigint")


# ---- classification ---------------------------------------------------------------


def label_encoding(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    from zonalytics.operators.classification import label_codes

    coded, _ = label_codes(_a(spark, tables_dir).tiers)
    return coded.select("zone_id", "risk_tier", "code")


def class_weights(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    from zonalytics.operators.classification import class_weights as weights_of

    return weights_of(_a(spark, tables_dir).tiers)


def forest_risk_prediction(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).forest[0]


def feature_importances(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return spark.createDataFrame(_a(spark, tables_dir).forest[1], "feature string, importance double, rank int")


def loo_cross_validation(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).loo


def spatial_folds(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).folds


def spatial_cross_validation(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).spatial_cv


def loo_by_spatial_block(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Forest predictions of every zone, made without its spatial block and the zones next to it."""
    return _a(spark, tables_dir).block_cv


def cv_summary(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).cv_summary


def pooled_validation_scores(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Accuracy and macro F1 of each validation over all zones held out, and the mean F1 of its folds.

    Folds of one zone have an F1 of 0 or 1, so their mean says nothing about rare tiers; the pooled one does.
    """
    from zonalytics.operators.classification import decode, macro_f1

    a = _a(spark, tables_dir)
    names = a.model_frame[1]
    tiers = [decode(F.col(c), names).alias(t) for c, t in (("code", "risk_tier"), ("pred", "predicted_tier"))]
    parts = {
        "leave_one_out": a.loo_predictions.select(F.col("zone_id").alias("fold"), *tiers),
        "spatial": a.spatial_cv.select("zone_id", "risk_tier", "predicted_tier"),
        "block": a.block_cv.select(F.col("block").cast("bigint"), "risk_tier", "predicted_tier"),
    }
    rows = None
    for name, part in parts.items():
        part = part.select(F.lit(name).alias("validation"), "*")
        rows = part if rows is None else rows.union(part)
    hits = rows.groupBy("validation").agg(
        F.count_distinct("fold").alias("n_folds"),
        F.count(F.lit(1)).alias("n_zones"),
        F.avg((F.col("risk_tier") == F.col("predicted_tier")).cast("int")).alias("accuracy"),
    )
    by_fold = macro_f1(rows, ["validation", "fold"]).groupBy("validation").agg(F.avg("f1").alias("f1_fold_mean"))
    scores = spark.createDataFrame([(name,) for name in parts], "validation string").join(hits, "validation", "left")
    scores = scores.join(macro_f1(rows, ["validation"]).withColumnRenamed("f1", "f1_macro"), "validation", "left")
    return scores.join(by_fold, "validation", "left").fillna(0, ["n_folds", "n_zones"]).select(
        "validation", "n_folds", "n_zones", "accuracy", "f1_macro", "f1_fold_mean"
    )


def validation_verdicts(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    s = {r["score"]: r["mean"] for r in a.cv_summary.collect()}
    sil = a.chosen_k.collect()[0]["best_silhouette"]
    acc_loo, acc_sp, f1 = s.get("loo_test_accuracy"), s.get("spatial_accuracy"), s.get("loo_test_f1_macro")
    gap = None if acc_loo is None or acc_sp is None else acc_loo - acc_sp
    row = (
        acc_loo,
        acc_sp,
        sil,
        f1,
        gap,
        None if gap is None else gap > 0.05,
        None if gap is None else abs(gap) <= 0.05,
        None if sil is None else sil > 0.5,
        None if f1 is None else f1 > 0.75,
    )
    return spark.createDataFrame(
        [row],
        "accuracy_loo double, accuracy_spatial double, silhouette double, f1_macro double, gap double, "
        "optimistic boolean, robust boolean, separated boolean, balanced boolean",
    )


def classification_report(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    from zonalytics.operators.classification import classification_report as report

    return report(_a(spark, tables_dir).forest[0])


def risk_forecast(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Each zone's severity band in the latest year, forecast from earlier years, next to the true one.

    The forest learns from pairs of a year's rates and index with the band of
    the year after, so incidents of the latest year never reach it.
    """
    from zonalytics.operators.forecast import forecast_bands

    a = _a(spark, tables_dir)
    years = [r["year"] for r in a.kept_totals.where(F.col("year") < F.lit(a.year)).select("year").distinct().collect()]
    area = a.measures.select("zone_id", "area_km2")

    def features(year: int) -> DataFrame:
        known = a.zone_table(year).join(area, "zone_id", "left")
        values = F.array(*(F.coalesce(c, F.lit(0.0)) for c in (*a.rate_columns, "composite_index", "area_km2")))
        return known.select("zone_id", F.lit(year).cast("int").alias("year"), values.alias("features"), index_band().alias("band"))

    past = None
    for year in sorted(years):
        past = features(year) if past is None else past.unionByName(features(year))
    if past is None:
        return spark.createDataFrame([], "zone_id bigint, year int, previous_band string, predicted_band string, band string")
    predicted = forecast_bands(past, a.year, a.config.forest_trees, a.config.forest_depth, a.config.seed)
    truth = a.zone_table().select("zone_id", index_band().alias("band"))
    return predicted.join(truth, "zone_id").select("zone_id", F.lit(a.year).cast("int").alias("year"), "previous_band", "predicted_band", "band")


# ---- reporting --------------------------------------------------------------------


def _wide(a: ZoneAnalysis) -> DataFrame:
    """Zone rows with the rate columns as in the top-zones table (3 places)."""
    zt = a.zone_table()
    return zt.select(
        "zone_id",
        "zone",
        "composite_index",
        *[round_half_even(indicators.rate_col(c), 3).alias(indicators.rate_col(c)) for c in a.categories],
    )


def _matches(zone_col, text: str):
    """Case-insensitive literal substring test; null names match only empty text."""
    if text == "":
        return F.lit(True)
    return F.coalesce(F.lower(zone_col).contains(F.lit(text.lower())), F.lit(False))


def ranking_table(
    spark: SparkSession, tables_dir: Tables, text: str = "", key: str = "composite_index", ascending: bool = False
) -> DataFrame:
    """Top ten by index first, then searched, re-sorted by ``key`` and numbered."""
    a = _a(spark, tables_dir)
    top = top_zones(a.zone_table(), a.categories).drop("rank").where(_matches(F.col("zone"), text))
    k = F.coalesce(F.col(key).cast("double"), F.lit(0.0))
    order = [k.asc() if ascending else k.desc(), F.asc("zone_id")]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *top.columns)


def zone_search(spark: SparkSession, tables_dir: Tables, text: str = "alto") -> DataFrame:
    a = _a(spark, tables_dir)
    zones = a.zone_table().select("zone_id", "zone")
    counts = zones.agg(F.count(F.lit(1)).alias("t"), F.count_if(_matches(F.col("zone"), text)).alias("m")).collect()[0]
    return zones.where(_matches(F.col("zone"), text)).select(
        "zone_id", "zone", F.lit(counts["m"]).cast("bigint").alias("n_matched"), F.lit(counts["t"]).cast("bigint").alias("n_total")
    )


def zone_profile(spark: SparkSession, tables_dir: Tables, names: Sequence[str] | None = None) -> DataFrame:
    """Each tracked rate, index, hotspot class and risk tier of the named zones."""
    from zonalytics.functions.text import fold_text

    a = _a(spark, tables_dir)
    if names is None:
        wanted = [r["zone"] for r in top_zones(a.zone_table(), a.categories, 3).collect() if r["zone"] is not None]
    else:
        wanted = [fold_text(n) for n in names if n is not None]
    long = a.indicator_table().where(F.col("zone").isin(wanted))
    hot = _local(spark, a).select("zone_id", "hotspot")
    return (
        long.join(hot, "zone_id", "left")
        .join(a.tiers.select("zone_id", "risk_tier"), "zone_id", "left")
        .select(
            "zone_id",
            "zone",
            "category",
            F.coalesce("rate", F.lit(0.0)).alias("rate"),
            "composite_index",
            F.coalesce("hotspot", F.lit("Not significant")).alias("hotspot"),
            "risk_tier",
        )
    )


def _pct_of_category_max(a: ZoneAnalysis, scope: str) -> DataFrame:
    if scope == "top10":
        top = top_zones(a.zone_table(), a.categories)
        cells = F.array(*[F.struct(F.lit(c).alias("category"), F.col(indicators.rate_col(c)).alias("rate")) for c in a.categories])
        long = top.select("zone_id", F.inline(cells))
    else:
        long = a.indicator_table().select("zone_id", "category", "rate")
    maxima = long.groupBy("category").agg(F.max("rate").alias("max_rate"))
    joined = long.join(F.broadcast(maxima), "category")
    pct = F.when(F.col("max_rate") == 0, F.lit(0.0)).otherwise(F.least(F.lit(100.0), 100.0 * F.col("rate") / F.col("max_rate")))
    return joined.select("zone_id", "category", "rate", F.coalesce(pct, F.lit(0.0)).alias("pct"))


def percent_of_category_max(spark: SparkSession, tables_dir: Tables, scope: str = "all") -> DataFrame:
    return _pct_of_category_max(_a(spark, tables_dir), scope)


def percent_of_zone_max(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    zt = a.zone_table()
    top = F.greatest(*[F.col(indicators.rate_col(c)) for c in a.categories])
    cells = F.array(*[F.struct(F.lit(c).alias("category"), F.col(indicators.rate_col(c)).alias("rate")) for c in a.categories])
    long = zt.select("zone_id", top.alias("zmax"), F.inline(cells))
    pct = F.when(F.col("zmax") == 0, F.lit(0.0)).otherwise(100.0 * F.col("rate") / F.col("zmax"))
    return long.select("zone_id", "category", "rate", F.coalesce(pct, F.lit(0.0)).alias("pct"))


def dominant_category(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Highest-rate category per zone; ties go to the first in display order."""
    a = _a(spark, tables_dir)
    cells = F.array(
        *[
            F.struct(F.col(indicators.rate_col(c)).alias("rate"), F.lit(-i).alias("neg_order"), F.lit(c).alias("category"))
            for i, c in enumerate(a.categories)
        ]
    )
    best = F.array_max(cells)
    return a.zone_table().select("zone_id", best["category"].alias("category"), best["rate"].alias("rate"))


def display_labels(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    from zonalytics.functions.text import title_case

    a = _a(spark, tables_dir)
    cats = spark.createDataFrame([(c,) for c in a.categories], "raw string").select(
        F.lit("category").alias("kind"), "raw", F.concat(F.lit("rate_"), F.replace(F.lower("raw"), F.lit(" "), F.lit("_"))).alias("rate_column")
    )
    zones = a.zone_table().where(F.col("zone").isNotNull()).select(
        F.lit("zone").alias("kind"), F.col("zone").alias("raw"), F.lit(None).cast("string").alias("rate_column")
    ).distinct()
    both = cats.unionByName(zones).withColumn("title", title_case("raw"))
    return both.select(
        "kind",
        "raw",
        "title",
        F.split("title", " ")[0].alias("first_word"),
        F.substring("title", 1, 8).alias("prefix8"),
        "rate_column",
    )


def index_band(cuts: tuple[float, float] = (0.8, 1.5)) -> Column:
    """Severity band of ``composite_index``."""
    return F.when(F.col("composite_index") > cuts[1], "high").when(F.col("composite_index") > cuts[0], "medium").otherwise("low")


def index_bands(spark: SparkSession, tables_dir: Tables, cuts: tuple[float, float] = (0.8, 1.5)) -> DataFrame:
    return _a(spark, tables_dir).zone_table().select("zone_id", "composite_index", index_band(cuts).alias("band"))


def heat_bands(spark: SparkSession, tables_dir: Tables, scope: str = "all", cuts: tuple[float, float] = (0.33, 0.66)) -> DataFrame:
    pct = _pct_of_category_max(_a(spark, tables_dir), scope)
    share = F.col("pct") / 100.0
    band = F.when(share > cuts[1], "high").when(share > cuts[0], "medium").otherwise("low")
    return pct.select("zone_id", "category", share.alias("share"), band.alias("band"))


def capped_scores(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    factors = a.tables.catalog.where(F.col("tracked")).select("category", "radar_factor", "gauge_ceiling")
    long = a.indicator_table().select("zone_id", "category", "rate").join(F.broadcast(factors), "category", "left")
    r = F.coalesce(F.col("rate"), F.lit(0.0))
    gauge = F.least(F.lit(100.0), F.coalesce(F.try_divide(100.0 * r, F.col("gauge_ceiling")), F.lit(0.0)))
    return long.select(
        "zone_id",
        "category",
        "rate",
        F.least(F.lit(100.0), F.coalesce(r * F.col("radar_factor"), F.lit(0.0))).alias("radar"),
        gauge.alias("gauge"),
        F.when(gauge > 60, "high").when(gauge > 30, "medium").otherwise("low").alias("gauge_band"),
    )


def choropleth_classes(spark: SparkSession, tables_dir: Tables, stops: int = 5) -> DataFrame:
    zt = _a(spark, tables_dir).zone_table()
    b = zt.agg(F.min("composite_index").alias("lo"), F.max("composite_index").alias("hi")).collect()[0]
    lo, hi = b["lo"], b["hi"]
    span = (hi - lo) if lo is not None else 0.0
    t = F.lit(0.0) if not span else F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("composite_index") - F.lit(lo)) / F.lit(span)))
    cls = F.least(F.lit(stops - 1), F.floor(F.lit(float(stops)) * F.col("position"))).cast("int")
    out = zt.select("zone_id", "composite_index", t.alias("position")).withColumn("class_index", cls)
    return out.select(
        "zone_id",
        "composite_index",
        "position",
        "class_index",
        (F.lit(lo) + F.col("class_index") * F.lit(span / stops)).alias("lower_break"),
        (F.lit(lo) + (F.col("class_index") + 1) * F.lit(span / stops)).alias("upper_break"),
        (F.lit(float(stops)) * F.col("position") - F.col("class_index")).alias("fraction"),
    )


def _shares(df: DataFrame, col: str) -> DataFrame:
    total = df.count()
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).select(
        col, "n", (100.0 * F.col("n") / F.lit(float(total))).alias("pct")
    )


def hotspot_shares(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _shares(_local(spark, tables_dir).select("zone_id", "hotspot"), "hotspot")


def risk_tier_shares(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _shares(_a(spark, tables_dir).tiers, "risk_tier")


def tier_members(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    named = a.tiers.join(a.zone_table().select("zone_id", "zone"), "zone_id")
    return named.groupBy("risk_tier").agg(
        F.array_join(F.sort_array(F.collect_list("zone")), ", ").alias("members"),
        F.count("zone").alias("n_members"),
    )


def top_total_rate(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    top = top_zones(a.zone_table(), a.categories)
    total = sum((F.coalesce(F.col(indicators.rate_col(c)), F.lit(0.0)) for c in a.categories[1:]), F.coalesce(F.col(indicators.rate_col(a.categories[0])), F.lit(0.0)))
    return top.agg(F.count(F.lit(1)).alias("n_zones"), F.coalesce(F.sum(total), F.lit(0.0)).alias("total_rate"))


def sorted_zones(spark: SparkSession, tables_dir: Tables, key: str = "composite_index", ascending: bool = False) -> DataFrame:
    """Every zone ordered by ``key``; text keys use case-insensitive Unicode collation."""
    from zonalytics.operators.components import dense_index

    a = _a(spark, tables_dir)
    wide = _wide(a)
    if key == "zone":
        k = F.collate(F.col("zone"), "UNICODE_CI")
        order = [k.asc_nulls_last() if ascending else k.desc_nulls_last()]
    else:
        k = F.coalesce(F.col(key).cast("double"), F.lit(0.0))
        order = [k.asc() if ascending else k.desc()]
    ranked = dense_index(wide, order + [F.asc("zone_id")], "pos")
    return ranked.select((F.col("pos") + 1).alias("position"), *wide.columns)


def top_zones_by_category(spark: SparkSession, tables_dir: Tables, n: int = 10) -> DataFrame:
    a = _a(spark, tables_dir)
    wide = _wide(a)
    cells = F.array(*[F.struct(F.lit(c).alias("category"), F.col(indicators.rate_col(c)).alias("rate")) for c in a.categories])
    long = wide.select("*", F.inline(cells))
    w = Window.partitionBy("category").orderBy(F.desc("rate"), F.asc("zone_id"))
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("category", "rank", "zone_id", "zone", "rate", *[indicators.rate_col(c) for c in a.categories])


def headline_kpis(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    zt = a.zone_table()
    lead = F.greatest(*[F.col(indicators.rate_col(c)) for c in a.categories])
    worst = zt.orderBy(F.desc("composite_index"), F.asc("zone_id")).limit(1).select("zone", "composite_index", lead.alias("lead")).collect()
    n = zt.count()
    n_high = a.tiers.where(F.col("risk_tier") == "High").count()
    hh = _local(spark, a).where(F.col("hotspot") == "High-High").count()
    w = worst[0] if worst else None
    row = (
        n,
        a.year,
        w["zone"] if w else None,
        w["composite_index"] if w else None,
        w["lead"] if w else None,
        n_high,
        100.0 * n_high / n if n else 0.0,
        100.0 * hh / n if n else 0.0,
    )
    return spark.createDataFrame(
        [row],
        "n_zones bigint, year int, worst_zone string, worst_index double, worst_lead_rate double, "
        "n_high bigint, pct_high double, pct_high_high double",
    )


def run_metrics(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    m = a.moran.where(F.col("variable") == "composite_index").collect()[0]
    s = {r["score"]: r["mean"] for r in a.cv_summary.collect()}
    k = a.chosen_k.collect()[0]
    top = sorted(a.forest[1], key=lambda t: t[2])[-1][0]

    def r4(v):
        return None if v is None else float(round(v, 4))

    row = (
        a.year,
        a.zone_table().count(),
        r4(m["moran_i"]),
        r4(m["p"]),
        r4(m["z"]),
        bool(m["significant"]) if m["significant"] is not None else False,
        r4(s.get("loo_test_accuracy")),
        r4(s.get("spatial_accuracy")),
        r4(s.get("loo_test_f1_macro")),
        int(k["k"]),
        r4(k["best_silhouette"]),
        top,
    )
    return spark.createDataFrame(
        [row],
        "year int, n_zones bigint, moran_i double, moran_p double, moran_z double, moran_significant boolean, "
        "accuracy_loo double, accuracy_spatial double, f1_macro double, k int, silhouette double, top_feature string",
    )


def chart_series(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Six nested series in one row: each is a sorted array of structs."""
    a = _a(spark, tables_dir)
    def series(df: DataFrame, fields: Sequence[str], name: str) -> DataFrame:
        return df.agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))

    sil = series(a.sweep.select("k", "silhouette"), ["k", "silhouette"], "silhouette_by_k")
    imp = spark.createDataFrame(a.forest[1], "feature string, importance double, rank int")
    imp_s = imp.agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "feature", "importance"))), lambda x: F.struct(x["feature"].alias("feature"), x["importance"].alias("importance"))).alias("importances"))
    mor = series(
        moran_by_category(spark, a).select("category", "moran_i", F.col("p"), "significant"),
        ["category", "moran_i", "p", "significant"],
        "moran_by_category",
    )
    hs = series(hotspot_shares(spark, a).select(F.col("hotspot").alias("label"), "n"), ["label", "n"], "hotspot_distribution")
    ts = series(risk_tier_shares(spark, a).select(F.col("risk_tier").alias("label"), "n"), ["label", "n"], "tier_distribution")
    top = top_zones(a.zone_table(), a.categories)
    top = top.join(_local(spark, a).select("zone_id", "hotspot"), "zone_id", "left").join(
        a.tiers.select("zone_id", "risk_tier"), "zone_id", "left"
    )
    top_s = top.agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", *[c for c in top.columns if c != "rank"]))),
            lambda x: x.dropFields("rank"),
        ).alias("top_zones")
    )
    # Each part is a one-row aggregate of a bounded series; they are put
    # side by side in one row.
    from pyspark.sql.types import StructType

    parts = [sil, imp_s, mor, hs, ts, top_s]
    fields = [f for p in parts for f in p.schema.fields]
    values = [v for p in parts for v in p.collect()[0]]
    return spark.createDataFrame([tuple(values)], StructType(fields))


def ward_tree(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    return _a(spark, tables_dir).ward_tree


def ward_clusters(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    from zonalytics.operators.ward import flat_clusters

    n = a.cluster_points.count()
    return flat_clusters(a.ward_tree, a.cluster_points, F.col("step") < F.lit(n - a.k)).select("zone_id", "cluster")


def ward_cut(spark: SparkSession, tables_dir: Tables, fraction: float = 0.7) -> DataFrame:
    a = _a(spark, tables_dir)
    from zonalytics.operators.ward import flat_clusters

    top = a.ward_tree.agg(F.max("height").alias("h")).collect()[0]["h"] or 0.0
    threshold = fraction * top
    labels = flat_clusters(a.ward_tree, a.cluster_points, F.col("height") <= F.lit(threshold))
    return labels.select("zone_id", "cluster", F.lit(threshold).alias("threshold"))


def clustering_comparison(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    a = _a(spark, tables_dir)
    zt = a.zone_table().select("zone_id", "zone")
    return (
        zt.join(a.kmeans_labels.select("zone_id", F.col("cluster").alias("kmeans_cluster")), "zone_id", "left")
        .join(a.dbscan().select("zone_id", F.col("cluster").alias("dbscan_cluster")), "zone_id", "left")
        .join(ward_clusters(spark, a).select("zone_id", F.col("cluster").alias("ward_cluster")), "zone_id", "left")
    )


# ---- streaming ----------------------------------------------------------------------


def incremental_incident_totals(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Run the incremental totals stream over the incident table and read the result."""
    from zonalytics.session import fresh_path
    from zonalytics.streaming.incremental import start_incremental_totals, totals_table

    a = _a(spark, tables_dir)
    output = fresh_path(spark, "incident_totals")
    checkpoint = fresh_path(spark, "incident_totals_checkpoint")
    # A file stream source watches a folder or a glob; the bracket makes the
    # glob match exactly the one table file.
    source = f"{a.tables.root.rstrip('/')}/incident_records.parque[t]"
    query = start_incremental_totals(spark, source, output, checkpoint, a.categories, a.excluded)
    query.awaitTermination()
    totals_table(spark, output).compact()
    return totals_table(spark, output).read()


def _incident_files(tables_dir: Tables) -> str:
    """The incident table as a stream's source."""
    # the bracket makes a glob, which a file stream can watch, of the one table file
    root = tables_dir.tables.root if isinstance(tables_dir, ZoneAnalysis) else tables_dir
    return f"{root.rstrip('/')}/incident_records.parque[t]"


def surge_alerts(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Stream all deliveries and return the weeks in which a zone had far more incidents than in the year before."""
    from zonalytics.session import fresh_path
    from zonalytics.streaming.surge_alerts import read_surge_alerts, start_surge_alerts

    a, output = _a(spark, tables_dir), fresh_path(spark, "surge_alerts")
    checkpoint = fresh_path(spark, "surge_alerts_checkpoint")
    start_surge_alerts(spark, _incident_files(tables_dir), output, checkpoint, a.categories, a.excluded).awaitTermination()
    return read_surge_alerts(spark, output)


def current_incident_records(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Stream all deliveries of the incident table and return each record's current version."""
    from zonalytics.session import fresh_path
    from zonalytics.streaming.current_records import read_current_records, records_table, start_current_records

    output = fresh_path(spark, "current_records")
    start_current_records(spark, _incident_files(tables_dir), output, fresh_path(spark, "current_records_checkpoint")).awaitTermination()
    records_table(spark, output).compact()
    columns = ["record_id", "year", "zone", "category", "quantity", "reported_at", "loaded_at", "source_file", "narrative"]
    return read_current_records(spark, output).select(*columns, "n_deliveries")


# ---- exports and the whole run ---------------------------------------------------------


def enriched_zones(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """One row per zone with every derived column of the analysis and its geometry."""
    return zone_results(_a(spark, tables_dir)).withColumn("hotspot", F.coalesce("hotspot", F.lit("Not significant")))


def zone_results(a: ZoneAnalysis) -> DataFrame:
    """``enriched_zones`` with null where a zone takes no part in a test."""
    spark = a.spark
    zt = a.zone_attributes
    local = _local(spark, a).select(
        "zone_id", "lisa_i", "lisa_p", (F.col("lisa_p") < F.lit(a.config.alpha)).alias("lisa_significant"), "hotspot"
    )
    pred = a.forest[0].select("zone_id", "predicted_tier")
    return (
        zt.join(local, "zone_id", "left")
        .join(a.tiers.select("zone_id", "risk_tier", F.col("cluster").alias("kmeans_cluster")), "zone_id", "left")
        .join(pred, "zone_id", "left")
        .join(a.dbscan().select("zone_id", F.col("cluster").alias("dbscan_cluster")), "zone_id", "left")
        .join(a.tables.shapes.select("zone_id", "geometry"), "zone_id", "left")
        .join(ward_clusters(spark, a).select("zone_id", F.col("cluster").alias("ward_cluster")), "zone_id", "left")
    )


def export_columns(a: ZoneAnalysis) -> list[str]:
    """The 23 exported feature properties."""
    return (
        ["zone"]
        + [indicators.total_col(c) for c in a.categories]
        + a.rate_columns
        + ["population", "area_km2", "composite_index", "lisa_i", "lisa_p", "lisa_significant", "hotspot", "risk_tier", "predicted_tier"]
        + ["kmeans_cluster", "dbscan_cluster", "ward_cluster"]
    )


def risk_model_run(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Tier, cluster and forest prediction per zone, with the run's k and accuracies."""
    a = _a(spark, tables_dir)
    s = {r["score"]: r["mean"] for r in a.cv_summary.collect()}
    k = a.chosen_k.collect()[0]
    return (
        a.tiers.join(a.forest[0].select("zone_id", "predicted_tier"), "zone_id")
        .withColumn("k", F.lit(k["k"]).cast("int"))
        .withColumn("silhouette", F.lit(k["best_silhouette"]).cast("double"))
        .withColumn("accuracy_loo", F.lit(s.get("loo_test_accuracy")).cast("double"))
        .withColumn("accuracy_spatial", F.lit(s.get("spatial_accuracy")).cast("double"))
    )


def map_tiles(spark: SparkSession, tables_dir: Tables) -> DataFrame:
    """Zones, coverage and index of every web map tile from zoom 11 to 16.

    The tiles themselves are written as GeoJSON to the folder ``tiles`` beside the result's own.
    """
    from zonalytics.operators import map_tiles as tiles
    from zonalytics.session import fresh_path

    a = _a(spark, tables_dir)
    index = a.zone_table().select("zone_id", F.col("zone").alias("name"), "composite_index")
    told = index.join(_local(spark, a).select("zone_id", "hotspot"), "zone_id", "left")
    told = told.join(a.forest[0].select("zone_id", "predicted_tier"), "zone_id", "left")
    folder = fresh_path(spark, "map_tiles")
    parts = write_table(tiles.zone_parts(a.spatial_features.select("zone_id", "polygons")), "zone_parts", f"{folder}/zone_parts")
    tiles.write_tiles(parts, told, f"{folder}/tiles")
    return write_table(tiles.tile_summary(parts, index.select("zone_id", "composite_index")), "map_tiles", f"{folder}/map_tiles")


CHOSEN_YEAR_SCHEMA = (
    "zone_id bigint, zone string, year int, composite_index double, lisa_i double, hotspot string, kmeans_cluster int, "
    "risk_tier string, dbscan_cluster int, ward_cluster int, predicted_tier string"
)


# ---- raw export lines ------------------------------------------------------------------
