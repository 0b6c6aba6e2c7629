"""Named queries: each takes a Spark session and the folder holding the tables.

These are the entry points a scheduler or notebook calls. Each one reads the
folder's tables (through the materialised layers of ``Layers``) and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import calendar as cal
from farebox.operators import bookings, cleaning, customers, drift, encoding, journeys, ordering, profiling, reports, repurchase, segmentation, stats
from farebox.plans import jobs, upload_jobs
from farebox.plans.layers import Layers, add_hour_bands, add_route_labels
from farebox.plans.layers import route_popularity as add_popularity
from farebox.plans.workspace import new_folder
from farebox.sources import dictionary_json


def layers(spark: SparkSession, folder: str) -> Layers:
    return Layers(spark, folder)


# Decoding and cleaning -----------------------------------------------------


def dictionary_fit(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).dictionary()


def customer_codes(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).customer_codes()


def dictionary_apply(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    out = encoding.apply_dictionary(ly.raw(), ly.table("hash_codes"))
    return out.select("order_id", "loaded_at", *encoding.LEGEND_NAMES.values())


def dictionary_extend(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    return ly.ws.layer("extended_dictionary", lambda: encoding.dictionary_extend(ly.table("hash_codes"), ly.raw()))


def decode_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).decoded()


def clean_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).clean()


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_audit(layers(spark, folder).flagged())


# Silver enrichment and ordering ---------------------------------------------


def holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return cal.holiday_calendar(layers(spark, folder).table("holidays"))


def purchase_calendar(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    return cal.purchase_calendar(ly.clean(), ly.table("holidays"))


def purchase_hour_bands(spark: SparkSession, folder: str) -> DataFrame:
    out = add_hour_bands(layers(spark, folder).clean())
    return out.select("order_id", "purchase_time", "tickets", "hour", "day_part", "ticket_band")


def route_labels(spark: SparkSession, folder: str) -> DataFrame:
    out = add_route_labels(layers(spark, folder).clean())
    return out.select("order_id", "route", "return_route", "carrier_pair", "same_carrier", "mirrored_route")


def chronological_order(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).silver().select("row_number", "order_id", "purchase_date", "loaded_at")


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).silver().select("row_number", "order_id", "purchase_date", "split")


def route_popularity(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    silver = ly.silver()
    rows = add_popularity(silver.where(F.col("split") == "train"), silver)
    return reports.route_popularity_rows(rows)


def next_holiday(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    return cal.next_holiday(ly.cutoff(), ly.report_calendar())


# Purchase reports -------------------------------------------------------------


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.value_counts(layers(spark, folder).train(), "tickets")


def value_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.value_shares(layers(spark, folder).silver(), "pre_holiday_5d")


def tickets_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return customers.tickets_per_customer(layers(spark, folder).train())


def ticket_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticket_outliers(customers.tickets_per_customer(layers(spark, folder).train()))


def ticket_total_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticket_total_distribution(customers.tickets_per_customer(layers(spark, folder).train()))


def holiday_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    return reports.holiday_daily_sales(ly.train(), ly.report_calendar())


def holiday_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holiday_ranking(holiday_daily_sales(spark, folder))


def gmv_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gmv_by_month(layers(spark, folder).train())


def gmv_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gmv_by_weekday(layers(spark, folder).train())


def mean_gmv_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mean_gmv_by_year(layers(spark, folder).train())


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_routes(layers(spark, folder).train())


def carrier_market_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_market_share(layers(spark, folder).train())


def same_carrier_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.same_carrier_rate(layers(spark, folder).train())


def carrier_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_revenue(layers(spark, folder).train())


def regime_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regime_summary(layers(spark, folder).train())


def monthly_gmv(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_gmv(layers(spark, folder).train())


def monthly_ticket_price(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_ticket_price(layers(spark, folder).train())


def route_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return reports.route_pareto(layers(spark, folder).train())


# Customers ------------------------------------------------------------------


def customer_base(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).gold().select(*customers.BASE_COLUMNS)


def customer_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).gold().select(*customers.BEHAVIOUR_COLUMNS)


def customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).gold().select("customer_id", "recency_days", "lifetime_days")


def customer_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).gold().select("customer_id", "is_repeat", "holiday_share", "round_trip_share")


def loyalty_score(spark: SparkSession, folder: str) -> DataFrame:
    return customers.loyalty_score(layers(spark, folder).train())


def gold_customers(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).gold()


def repeat_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_customer_share(layers(spark, folder).gold())


def repeat_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_customer_profile(layers(spark, folder).gold())


def cluster_features(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cluster_features(layers(spark, folder).gold())


def timing_features(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    nxt = cal.next_holiday(ly.cutoff(), ly.report_calendar()).select(
        F.col("days_to_next").alias("days_to_next_holiday")
    )
    return customers.timing_features(ly.gold(), ly.train(), nxt)


def seeded_sample(spark: SparkSession, folder: str) -> DataFrame:
    return ordering.seeded_sample(layers(spark, folder).gold())


# Profiling and integrity --------------------------------------------------------


def table_profile(spark: SparkSession, folder: str, table: str = "purchases") -> DataFrame:
    return profiling.table_profile(layers(spark, folder).table(table))


def null_counts(spark: SparkSession, folder: str, table: str = "purchases", only_missing: bool = False) -> DataFrame:
    return profiling.null_counts(layers(spark, folder).table(table), only_missing)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_rows(layers(spark, folder).raw())


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    return profiling.key_uniqueness(ly.raw(), ly.dictionary())


def order_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.order_version_conflicts(layers(spark, folder).raw())


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    bronze = ly.raw().select(F.to_date("purchase_date", "yyyy-MM-dd").alias("purchase_date"))
    return profiling.date_range({"bronze": bronze, "clean": ly.clean()})


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.late_arrivals(layers(spark, folder).raw())


def dictionary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nested JSON dictionary, read it back, check it equals the table, return the nested rows."""
    ly = layers(spark, folder)
    fitted = ly.dictionary()
    path = new_folder(spark, "dictionary_json")
    dictionary_json.save(fitted, path)
    back = dictionary_json.load(spark, path)
    lost = fitted.exceptAll(back).limit(1).count() + back.exceptAll(fitted).limit(1).count()
    if lost:
        raise RuntimeError("the saved JSON dictionary does not read back to the fitted dictionary")
    return dictionary_json.nested(back)


# Uploads and bronze maintenance ---------------------------------------------------


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return upload_jobs.bronze_ingest(spark, folder)


def upload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return upload_jobs.upload_quarantine(spark, folder)


def silver_append_job(spark: SparkSession, folder: str) -> DataFrame:
    return upload_jobs.silver_append_job(spark, folder)


def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.bronze_append(spark, folder)


def purchases_latest_merge(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.purchases_latest_merge(spark, folder)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.silver_build(spark, folder)


def gold_customer_build(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.gold_customer_build(spark, folder)


# Statistics ---------------------------------------------------------------------


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return stats.describe_numeric(layers(spark, folder).gold())


def skewness_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return stats.skewness_ranking(layers(spark, folder).gold())


def log_skew_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return stats.log_skew_comparison(layers(spark, folder).gold())


def feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return stats.feature_histograms(layers(spark, folder).gold())


def feature_density(spark: SparkSession, folder: str) -> DataFrame:
    return stats.feature_density(layers(spark, folder).gold())


def iqr_outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    return stats.iqr_outlier_report(layers(spark, folder).gold())


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.pearson_matrix(layers(spark, folder).gold())


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.spearman_matrix(layers(spark, folder).gold())


def vif_report(spark: SparkSession, folder: str) -> DataFrame:
    return stats.vif_report(layers(spark, folder).gold())


def spearman_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return stats.spearman_pairs(layers(spark, folder).gold())


def loglog_regression(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    sample = ordering.seeded_sample(ly.gold()).join(ly.gold(), "customer_id")
    return stats.loglog_regression(sample)


def loglog_fit_lines(spark: SparkSession, folder: str) -> DataFrame:
    ly = layers(spark, folder)
    return stats.loglog_fit_lines(ordering.seeded_sample(ly.gold()).join(ly.gold(), "customer_id"))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_feature_quantiles(layers(spark, folder).gold())


# Segmentation -------------------------------------------------------------------


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.Segments(spark, folder).scaled()


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.Segments(spark, folder).fit().assignments


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    seg = jobs.Segments(spark, folder)
    out = None
    for fit in seg.fits(segmentation.CURVE_KS).values():
        part = segmentation.inertia(seg.scaled(), fit)
        out = part if out is None else out.unionByName(part)
    return out


def squared_silhouette_curve(spark: SparkSession, folder: str) -> DataFrame:
    seg = jobs.Segments(spark, folder)
    return segmentation.silhouettes(seg.scaled(), list(seg.fits(segmentation.CURVE_KS).values()))


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    seg = jobs.Segments(spark, folder)
    out = None
    for fit in seg.fits(segmentation.PROFILE_KS).values():
        part = segmentation.segment_profiles(seg.features(), fit)
        out = part if out is None else out.unionByName(part)
    return out


def segment_personas(spark: SparkSession, folder: str) -> DataFrame:
    seg = jobs.Segments(spark, folder)
    return segmentation.segment_personas(seg.features(), seg.fit())


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.pca_projection(jobs.Segments(spark, folder).scaled())


def segment_index(spark: SparkSession, folder: str) -> DataFrame:
    seg = jobs.Segments(spark, folder)
    return segmentation.segment_index(seg.fit().assignments, seg.ly.gold())


def segment_stability(spark: SparkSession, folder: str) -> DataFrame:
    seg = jobs.Segments(spark, folder)
    return segmentation.segment_stability(seg.fit().assignments, seg.ly.gold())


def segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.segmentation_job(spark, folder)


# Repurchase model ---------------------------------------------------------------


def repurchase_label(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.Repurchase(spark, folder).labels()


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    rp = jobs.Repurchase(spark, folder)
    return repurchase.label_balance(rp.labels(), rp.ly.split("val"), rp.ly.cutoff())


def model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.Repurchase(spark, folder).matrix()


def randomized_search(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates of the logistic-regression search with their cross-validated average precision."""
    cv = jobs.Repurchase(spark, folder).search()
    rows = []
    best = max(range(len(cv.avgMetrics)), key=lambda i: cv.avgMetrics[i])
    for i, (params, metric) in enumerate(zip(cv.getEstimatorParamMaps(), cv.avgMetrics)):
        text = ", ".join(f"{p.name}={v}" for p, v in sorted(params.items(), key=lambda kv: kv[0].name))
        rows.append((i, text, float(metric), i == best))
    return spark.createDataFrame(rows, "candidate int, params string, mean_average_precision double, is_best boolean")


def score_customers(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.Repurchase(spark, folder).eval_scores().select("customer_id", "score", "prediction")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase.roc_auc(jobs.Repurchase(spark, folder).eval_scores())


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase.average_precision(jobs.Repurchase(spark, folder).eval_scores())


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase.classification_metrics(jobs.Repurchase(spark, folder).eval_scores())


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase.score_distribution(jobs.Repurchase(spark, folder).eval_scores())


def compare_strategies(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.compare_strategies(spark, folder)


def repurchase_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.repurchase_model_job(spark, folder)


def day_part_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.day_part_mix(layers(spark, folder).train())


def carrier_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_pair_counts(layers(spark, folder).train())


def monthly_round_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_round_trip_share(layers(spark, folder).train())


def columns_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric, categorical and date columns of the training purchases."""
    return profiling.column_kinds(layers(spark, folder).train()).select("column", "kind")


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` training purchases in time order, with all columns of the silver layer."""
    return layers(spark, folder).split("train").where(F.col("row_number") < n)


PURCHASE_NUMBERS = ["gmv", "tickets", "weekday", "is_weekend", "is_holiday", "pre_holiday_5d", "hour", "same_carrier", "mirrored_route", "route_popularity"]


def purchase_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each pair of numeric columns of the training purchases."""
    return stats.pearson_matrix(layers(spark, folder).train(), PURCHASE_NUMBERS)


def route_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.route_transitions(layers(spark, folder).train())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.cohort_retention(layers(spark, folder).train())


def split_drift(spark: SparkSession, folder: str) -> DataFrame:
    return drift.split_drift(layers(spark, folder).silver())


def booking_history(spark: SparkSession, folder: str) -> DataFrame:
    return bookings.booking_history(layers(spark, folder).raw())


def net_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.net_revenue_job(spark, folder)
