"""Reference SQL (DuckDB) for the queries whose result SQL can state.

Each statement runs over views named after the tables (purchases, holidays,
hash_codes, upload_lines). Most of them build on the layer definitions of
``purchase_layers.sql``; the tests compare every Spark query with its
statement. Queries whose result depends on a learned model, a sketch or a
numerical method beyond SQL (k-means, model search, approximate quantiles,
rank correlations, p-values, variance inflation, densities) have none.
"""

from __future__ import annotations

from importlib import resources

PURCHASE_LAYERS = resources.files("farebox.plans").joinpath("purchase_layers.sql").read_text(encoding="utf-8")

# Final statements over the layer definitions, by query name.
LAYER_QUERIES = {
    "revenue_concentration": """
        WITH spends AS (
            SELECT regime, customer_id, sum(coalesce(gmv, 0)) AS spend, count(DISTINCT order_id) > 1 AS again
            FROM train WHERE customer_id <> 'Cliente_-1' GROUP BY regime, customer_id
        ),
        placed AS (
            SELECT *, row_number() OVER (PARTITION BY regime ORDER BY spend) AS i, count(*) OVER (PARTITION BY regime) AS n FROM spends
        )
        SELECT regime, count(*) AS customers, sum(spend) AS gmv_total,
               sum(spend) FILTER (WHERE again) / sum(spend) AS repeat_share,
               sum(spend) FILTER (WHERE i > n - ceil(n / 10)) / sum(spend) AS top_share,
               sum((2 * i - n - 1) * spend) / (max(n) * sum(spend)) AS gini
        FROM placed GROUP BY regime
    """,
    "sales_change_causes": """
        WITH sold AS (
            SELECT year(purchase_date) AS year, route, sum(tickets) AS t, sum(gmv) AS g FROM silver WHERE gmv IS NOT NULL GROUP BY ALL
        ),
        sides AS (
            SELECT coalesce(a.year, b.year + 1) AS year, a.t AS t, a.g AS g, b.t AS t0, b.g AS g0, coalesce(a.t > 0 AND b.t > 0, false) AS shared
            FROM sold a FULL JOIN sold b ON a.route = b.route AND a.year = b.year + 1
        )
        SELECT CAST(year AS INTEGER) AS year, sum(g0) AS gmv_before, sum(g) AS gmv,
               coalesce(sum((t - t0) * g0 / t0) FILTER (WHERE shared), 0) AS volume_effect,
               coalesce(sum((g / t - g0 / t0) * t) FILTER (WHERE shared), 0) AS price_effect,
               coalesce(sum(g) FILTER (WHERE NOT shared), 0) AS added_routes,
               -coalesce(sum(g0) FILTER (WHERE NOT shared), 0) AS dropped_routes
        FROM sides GROUP BY year HAVING count(g) > 0 AND count(g0) > 0
    """,
    "carrier_price_index": """
        WITH sold AS (
            SELECT route, carrier, sum(tickets) AS t, sum(gmv) AS g FROM train
            WHERE gmv IS NOT NULL AND tickets > 0 AND carrier <> '0' GROUP BY route, carrier
        ),
        against AS (
            SELECT a.route, a.carrier, a.t, a.g, sum(b.g) / sum(b.t) AS price
            FROM sold a JOIN sold b ON a.route = b.route AND a.carrier <> b.carrier GROUP BY ALL
        )
        SELECT carrier, count(*) AS routes, CAST(sum(t) AS BIGINT) AS tickets, sum(g) AS gmv, sum(t * price) AS rival_gmv, sum(g) / sum(t * price) AS price_index
        FROM against GROUP BY carrier
    """,
    "open_data_release_job": """
        WITH fine AS (
            SELECT date_trunc('month', purchase_date) AS m, date_trunc('year', purchase_date) AS y, origin, destination, customer_id, coalesce(gmv, 0) AS g FROM clean
        ),
        level1 AS (SELECT m, origin, destination, count(DISTINCT customer_id) AS c, count(*) AS n, sum(g) AS g FROM fine GROUP BY ALL HAVING c >= 5),
        left1 AS (SELECT * FROM fine ANTI JOIN level1 USING (m, origin, destination)),
        level2 AS (SELECT y, origin, destination, count(DISTINCT customer_id) AS c, count(*) AS n, sum(g) AS g FROM left1 GROUP BY ALL HAVING c >= 5),
        left2 AS (SELECT * FROM left1 ANTI JOIN level2 USING (y, origin, destination)),
        level3 AS (SELECT y, origin, count(DISTINCT customer_id) AS c, count(*) AS n, sum(g) AS g FROM left2 GROUP BY ALL HAVING c >= 5)
        SELECT 1 AS level, CAST(m AS DATE) AS period, origin, destination, c AS customers, n AS purchases, g AS gmv_total FROM level1
        UNION ALL SELECT 2, CAST(y AS DATE), origin, destination, c, n, g FROM level2
        UNION ALL SELECT 3, CAST(y AS DATE), origin, NULL, c, n, g FROM level3
    """,
    "dictionary_fit": "SELECT code_domain, hash, code FROM dictionary",
    "customer_codes": "SELECT customer_hash, customer_id FROM customer_codes",
    "decode_purchases": "SELECT * FROM decoded",
    "clean_purchases": "SELECT * FROM clean",
    "cleaning_audit": """
        SELECT r.reason, CAST(coalesce(c.n, 0) AS BIGINT) AS n
        FROM (VALUES ('gmv_nonpositive'), ('same_endpoints'), ('inconsistent_return'), ('single_ticket_return')) r(reason)
        LEFT JOIN (SELECT reject_reason, count(*) AS n FROM flagged GROUP BY reject_reason) c ON c.reject_reason = r.reason
        UNION ALL SELECT 'total_removed', count(*) FILTER (WHERE reject_reason IS NOT NULL) FROM flagged
        UNION ALL SELECT 'total_kept', count(*) FILTER (WHERE reject_reason IS NULL) FROM flagged
    """,
    "key_uniqueness": """
        SELECT 'rows' AS measure, count(*) AS value FROM purchases
        UNION ALL SELECT 'distinct_order_ids', count(DISTINCT order_id) FROM purchases
        UNION ALL SELECT 'repeated_order_ids', count(*) FROM (SELECT order_id FROM purchases GROUP BY order_id HAVING count(*) > 1)
        UNION ALL SELECT 'cities', count(*) FROM dictionary WHERE code_domain = 'city'
        UNION ALL SELECT 'carriers', count(*) FROM dictionary WHERE code_domain = 'carrier'
        UNION ALL SELECT 'customers', count(DISTINCT customer_hash) FROM purchases
    """,
    "holiday_calendar": "SELECT holiday_date, holiday_name FROM national_calendar",
    "purchase_calendar": """
        SELECT order_id, purchase_date, year, month, day, weekday, is_weekend, regime, is_holiday, pre_holiday_5d FROM silver
    """,
    "purchase_hour_bands": "SELECT order_id, purchase_time, tickets, hour, day_part, ticket_band FROM silver",
    "route_labels": "SELECT order_id, route, return_route, carrier_pair, same_carrier, mirrored_route FROM silver",
    "chronological_order": "SELECT row_number, order_id, purchase_date, loaded_at FROM silver",
    "temporal_split": "SELECT row_number, order_id, purchase_date, split FROM silver",
    "route_popularity": """
        SELECT s.row_number, s.split, s.route, CAST(coalesce(rc.popularity, 0) AS BIGINT) AS route_popularity
        FROM silver s LEFT JOIN route_counts rc ON rc.route = s.route
    """,
    "next_holiday": """
        SELECT k.cutoff, min(c.holiday_date) AS next_holiday,
               CAST(coalesce(date_diff('day', k.cutoff, min(c.holiday_date)), 999) AS INTEGER) AS days_to_next
        FROM cutoff k LEFT JOIN report_calendar c ON c.holiday_date > k.cutoff GROUP BY k.cutoff
    """,
    "seeded_sample": """
        SELECT customer_id, sample_rank FROM (
            SELECT customer_id, CAST(row_number() OVER (ORDER BY md5('42' || customer_id), customer_id) AS INTEGER) AS sample_rank
            FROM gold
        ) WHERE sample_rank <= 30000
    """,
    "silver_build": "SELECT * FROM silver",
    "gold_customer_build": "SELECT * FROM gold",
    "customer_base": """
        SELECT customer_id, gmv_total, gmv_mean, purchases, tickets_total, tickets_mean, first_purchase, last_purchase,
               destinations, carriers FROM gold
    """,
    "customer_behaviour": """
        SELECT customer_id, pre_holiday_purchases, round_trips, weekend_share, route_popularity_mean, modal_regime FROM gold
    """,
    "customer_recency": "SELECT customer_id, recency_days, lifetime_days FROM gold",
    "customer_ratios": "SELECT customer_id, is_repeat, holiday_share, round_trip_share FROM gold",
    "loyalty_score": "SELECT customer_id, loyalty_score FROM customer_carrier",
    "repeat_customer_share": """
        SELECT CAST(r.is_repeat AS BIGINT) AS is_repeat, r.label, CAST(coalesce(c.n, 0) AS BIGINT) AS customers,
               coalesce(c.n, 0) / (SELECT count(*) FROM gold) AS share
        FROM (VALUES (0, 'One-Shot'), (1, 'Recorrente')) r(is_repeat, label)
        LEFT JOIN (SELECT is_repeat, count(*) AS n FROM gold GROUP BY is_repeat) c ON c.is_repeat = r.is_repeat
    """,
    "repeat_customer_profile": """
        SELECT is_repeat, CASE WHEN is_repeat = 1 THEN 'Recorrente' ELSE 'One-Shot' END AS label,
               round_even(quantile_cont(gmv_total, 0.5), 2) AS gmv_total_median,
               round_even(quantile_cont(tickets_mean, 0.5), 2) AS tickets_mean_median,
               round_even(quantile_cont(recency_days, 0.5), 2) AS recency_median,
               round_even(quantile_cont(destinations, 0.5), 2) AS destinations_median,
               round_even(quantile_cont(loyalty_score, 0.5), 2) AS loyalty_median,
               round_even(avg(holiday_share), 2) AS holiday_share_mean
        FROM gold GROUP BY is_repeat
    """,
    "cluster_features": """
        SELECT customer_id, ln(1 + gmv_total) AS gmv_total_log, ln(1 + purchases) AS purchases_log,
               ln(1 + destinations) AS destinations_log, ln(1 + route_popularity_mean) AS route_popularity_mean_log,
               ln(1 + recency_days) AS recency_days_log, ln(1 + lifetime_days) AS lifetime_days_log,
               tickets_mean, weekend_share, holiday_share, round_trip_share, loyalty_score
        FROM gold
        WHERE gmv_total IS NOT NULL AND purchases IS NOT NULL AND destinations IS NOT NULL
          AND route_popularity_mean IS NOT NULL AND recency_days IS NOT NULL AND lifetime_days IS NOT NULL
          AND tickets_mean IS NOT NULL AND weekend_share IS NOT NULL AND holiday_share IS NOT NULL
          AND round_trip_share IS NOT NULL AND loyalty_score IS NOT NULL
    """,
    "timing_features": """
        SELECT g.customer_id,
               CASE WHEN t.rows IS NULL THEN 0.0 WHEN g.purchases > 0 THEN t.peak / g.purchases END AS peak_season_share,
               CASE WHEN t.rows IS NULL THEN 0.0 WHEN g.purchases > 0 THEN t.vacation / g.purchases END AS vacation_share,
               CAST(month(t.last) AS INTEGER) AS last_purchase_month,
               CASE WHEN t.rows > 1 THEN date_diff('day', t.first, t.last) / (t.rows - 1) ELSE 9999.0 END AS mean_interval_days,
               n.days_to_next AS days_to_next_holiday
        FROM gold g
        LEFT JOIN (
            SELECT customer_id, count(*) AS rows, count(*) FILTER (WHERE month IN (1, 7, 12)) AS peak,
                   count(*) FILTER (WHERE month IN (1, 7, 11, 12)) AS vacation,
                   min(purchase_date) AS first, max(purchase_date) AS last
            FROM train GROUP BY customer_id
        ) t ON t.customer_id = g.customer_id
        CROSS JOIN (
            SELECT CAST(coalesce(date_diff('day', k.cutoff, min(c.holiday_date)), 999) AS INTEGER) AS days_to_next
            FROM cutoff k LEFT JOIN report_calendar c ON c.holiday_date > k.cutoff GROUP BY k.cutoff
        ) n
    """,
    "value_counts": "SELECT CAST(tickets AS VARCHAR) AS value, count(*) AS n FROM train WHERE tickets IS NOT NULL GROUP BY tickets",
    "value_shares": """
        SELECT CAST(pre_holiday_5d AS INTEGER) AS value, count(*) / (SELECT count(*) FROM silver) AS share
        FROM silver GROUP BY pre_holiday_5d
    """,
    "tickets_per_customer": "SELECT customer_id, CAST(sum(tickets) AS BIGINT) AS total_tickets FROM train GROUP BY customer_id",
    "ticket_outliers": """
        WITH t AS (SELECT customer_id, CAST(sum(tickets) AS BIGINT) AS total_tickets FROM train GROUP BY customer_id),
        q AS (SELECT quantile_cont(total_tickets, 0.25) AS q1, quantile_cont(total_tickets, 0.75) AS q3, count(*) AS m FROM t),
        f AS (SELECT q1, q3, m, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
        o AS (SELECT t.*, f.* FROM t, f WHERE t.total_tickets < f.lower OR t.total_tickets > f.upper)
        SELECT customer_id, total_tickets, q1, q3, lower, upper, (SELECT count(*) FROM o) AS n_outliers,
               100.0 * (SELECT count(*) FROM o) / m AS pct_outliers
        FROM o
    """,
    "ticket_total_distribution": """
        WITH t AS (SELECT customer_id, CAST(sum(tickets) AS BIGINT) AS total_tickets FROM train GROUP BY customer_id)
        SELECT total_tickets, count(*) AS customers, 100.0 * count(*) / (SELECT count(*) FROM t) AS pct
        FROM t GROUP BY total_tickets ORDER BY total_tickets LIMIT 10
    """,
    "holiday_daily_sales": """
        SELECT t.purchase_date AS holiday_date, c.holiday_name,
               coalesce(CAST(sum(CAST(t.gmv AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS gmv_total,
               count(t.gmv) AS purchases, CAST(sum(t.tickets) AS BIGINT) AS tickets_total
        FROM train t JOIN report_calendar c ON c.holiday_date = t.purchase_date
        WHERE t.is_holiday = 1
        GROUP BY t.purchase_date, c.holiday_name
    """,
    "holiday_ranking": """
        WITH d AS (
            SELECT t.purchase_date AS holiday_date, c.holiday_name,
                   coalesce(CAST(sum(CAST(t.gmv AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS gmv_total,
                   count(t.gmv) AS purchases, CAST(sum(t.tickets) AS BIGINT) AS tickets_total
            FROM train t JOIN report_calendar c ON c.holiday_date = t.purchase_date
            WHERE t.is_holiday = 1 GROUP BY t.purchase_date, c.holiday_name
        ), n AS (
            SELECT holiday_name,
                   round_even(CAST(sum(CAST(gmv_total AS DECIMAL(18, 2))) AS DOUBLE) / count(*), 2) AS gmv_mean,
                   round_even(avg(purchases), 2) AS purchases_mean, round_even(avg(tickets_total), 2) AS tickets_mean,
                   count(*) AS years
            FROM d GROUP BY holiday_name
        )
        SELECT CAST(row_number() OVER (ORDER BY gmv_mean DESC, holiday_name) AS INTEGER) AS rank, holiday_name,
               gmv_mean, purchases_mean, tickets_mean, years
        FROM n ORDER BY gmv_mean DESC, holiday_name LIMIT 10
    """,
    "gmv_by_month": """
        SELECT month, coalesce(CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS gmv FROM train GROUP BY month
    """,
    "gmv_by_weekday": """
        SELECT weekday, (['Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb', 'Dom'])[weekday + 1] AS label,
               coalesce(CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS gmv
        FROM train GROUP BY weekday
    """,
    "mean_gmv_by_year": """
        SELECT year, CASE WHEN count(gmv) > 0 THEN CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE) / count(gmv) END AS gmv_mean
        FROM train GROUP BY year
    """,
    "top_routes": """
        SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, route) AS INTEGER) AS rank, route, count(*) AS n
        FROM train GROUP BY route ORDER BY n DESC, route LIMIT 15
    """,
    "carrier_market_share": """
        SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, carrier) AS INTEGER) AS rank, carrier,
               100.0 * count(*) / (SELECT count(*) FROM train) AS pct
        FROM train GROUP BY carrier ORDER BY pct DESC, carrier LIMIT 10
    """,
    "same_carrier_rate": "SELECT 100.0 * avg(same_carrier) AS rate FROM train",
    "carrier_revenue": """
        WITH c AS (
            SELECT carrier,
                   CASE WHEN count(gmv) > 0 THEN CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE) / count(gmv) END AS gmv_mean,
                   count(gmv) AS sales, coalesce(CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS gmv_total
            FROM train GROUP BY carrier
        )
        SELECT CAST(row_number() OVER (ORDER BY gmv_total DESC, carrier) AS INTEGER) AS rank, carrier, gmv_mean, sales, gmv_total
        FROM c ORDER BY gmv_total DESC, carrier LIMIT 10
    """,
    "regime_summary": """
        SELECT regime,
               round_even(coalesce(CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE), 0.0), 2) AS gmv_total,
               round_even(CASE WHEN count(gmv) > 0 THEN CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE) / count(gmv) END, 2) AS gmv_mean,
               count(gmv) AS purchases, round_even(avg(tickets), 2) AS tickets_mean
        FROM train GROUP BY regime
    """,
    "monthly_gmv": """
        SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
               coalesce(CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS gmv,
               CAST(date_trunc('month', purchase_date) AS DATE) <= DATE '2023-05-05'
                 AND last_day(CAST(date_trunc('month', purchase_date) AS DATE)) >= DATE '2020-03-11' AS in_band
        FROM train GROUP BY 1
    """,
    "monthly_ticket_price": """
        SELECT month, gmv, tickets, CASE WHEN tickets <> 0 THEN gmv / tickets END AS price_per_ticket FROM (
            SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
                   coalesce(CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS gmv,
                   CAST(sum(tickets) AS BIGINT) AS tickets
            FROM train GROUP BY 1
        )
    """,
    "route_pareto": """
        WITH c AS (SELECT route, count(*) AS n FROM train GROUP BY route),
        r AS (SELECT n, sum(n) OVER (ORDER BY n DESC, route ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                     sum(n) OVER () AS total FROM c)
        SELECT CAST(count(*) FILTER (WHERE cum / total <= 0.8) AS BIGINT) AS routes_80, CAST(count(*) AS BIGINT) AS routes,
               0.8 AS threshold
        FROM r
    """,
    "date_range": """
        SELECT 'bronze' AS layer, min(pdate) AS first_date, max(pdate) AS last_date, count(*) AS rows FROM typed
        UNION ALL SELECT 'clean', min(purchase_date), max(purchase_date), count(*) FROM clean
    """,
    "repurchase_label": """
        SELECT g.customer_id, CAST(b.customer_id IS NOT NULL AS BIGINT) AS target
        FROM gold g LEFT JOIN (
            SELECT DISTINCT v.customer_id FROM validation v, cutoff k WHERE v.purchase_date <= k.cutoff + INTERVAL 30 DAY
        ) b ON b.customer_id = g.customer_id
    """,
    "label_balance": """
        WITH b AS (SELECT DISTINCT v.customer_id FROM validation v, cutoff k WHERE v.purchase_date <= k.cutoff + INTERVAL 30 DAY),
        l AS (SELECT g.customer_id, b.customer_id IS NOT NULL AS pos FROM gold g LEFT JOIN b ON b.customer_id = g.customer_id),
        c AS (SELECT count(*) AS m, count(*) FILTER (WHERE pos) AS p FROM l)
        SELECT (SELECT count(*) FROM b) AS buyers_in_window, m AS customers, p AS positives, m - p AS negatives,
               p / m AS positive_share, (m - p) / m AS negative_share,
               CASE WHEN p > 0 THEN CAST(floor((m - p) / p) AS BIGINT) END AS ratio
        FROM c
    """,
}

LAYER_QUERIES["day_part_mix"] = """
    SELECT day_part, ticket_band, count(*) AS purchases, count(*) / (SELECT count(*) FROM train) AS share
    FROM train GROUP BY day_part, ticket_band
"""
LAYER_QUERIES["carrier_pair_counts"] = """
    SELECT carrier_pair, count(*) AS purchases,
           coalesce(CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS gmv_total
    FROM train GROUP BY carrier_pair
"""
LAYER_QUERIES["monthly_round_trip_share"] = """
    SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS purchases,
           count(*) FILTER (WHERE return_destination <> '0') AS round_trips,
           count(*) FILTER (WHERE return_destination <> '0') / count(*) AS round_trip_share
    FROM train GROUP BY 1
"""

LAYER_QUERIES["dictionary_export"] = """
    SELECT d.code_domain, coalesce(m.codes, CAST(MAP {} AS MAP(VARCHAR, BIGINT))) AS codes
    FROM (VALUES ('city'), ('carrier')) d(code_domain)
    LEFT JOIN (SELECT code_domain, map(list(hash), list(code)) AS codes FROM dictionary GROUP BY code_domain) m
      ON m.code_domain = d.code_domain
"""

# Gold numeric features, for the statistics statements.
_FEATURES = [
    "gmv_total", "gmv_mean", "purchases", "tickets_total", "tickets_mean", "destinations", "carriers",
    "pre_holiday_purchases", "round_trips", "weekend_share", "route_popularity_mean", "recency_days",
    "lifetime_days", "is_repeat", "holiday_share", "round_trip_share", "loyalty_score",
]
_LONG = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i} AS pos, CAST({f} AS DOUBLE) AS value FROM gold" for i, f in enumerate(_FEATURES)
)

STAT_QUERIES = {
    "describe_numeric": f"""
        SELECT feature, count(value) AS n, avg(value) AS mean,
               CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
               quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
               max(value) AS max
        FROM ({_LONG}) GROUP BY feature
    """,
    "skewness_ranking": f"""
        WITH s AS (
            SELECT feature, CASE WHEN count(value) < 3 THEN NULL WHEN var_pop(value) = 0 THEN 0.0 ELSE skewness(value) END AS skew
            FROM ({_LONG}) GROUP BY feature
        )
        SELECT CAST(row_number() OVER (ORDER BY skew DESC NULLS LAST, feature) AS INTEGER) AS rank, feature, skew FROM s
    """,
    "iqr_outlier_report": f"""
        WITH l AS ({_LONG}),
        q AS (SELECT feature, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
              FROM l WHERE value IS NOT NULL GROUP BY feature),
        f AS (SELECT feature, n, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
        c AS (SELECT f.feature, f.n, f.lower, f.upper,
                     count(*) FILTER (WHERE l.value < f.lower OR l.value > f.upper) AS n_outliers, max(l.value) AS max
              FROM f JOIN l ON l.feature = f.feature AND l.value IS NOT NULL GROUP BY f.feature, f.n, f.lower, f.upper),
        r AS (SELECT feature, n_outliers, round_even(100.0 * n_outliers / n, 2) AS pct, round_even(lower, 2) AS lower,
                     round_even(upper, 2) AS upper, round_even(max, 2) AS max FROM c)
        SELECT CAST(row_number() OVER (ORDER BY pct DESC, feature) AS INTEGER) AS rank, feature, n_outliers, pct, lower,
               upper, max FROM r
    """,
}


# Upload parsing in SQL: the same tokenising rule, written with DuckDB's regular expressions.
_UPLOAD_PARSE = r"""
    normalised AS (
        SELECT file_name, received_at, line_no, line,
               CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
                    ELSE regexp_replace(line, '\r$', '') END AS text
        FROM upload_lines
    ),
    candidate AS (
        SELECT *, text || ',' AS padded FROM normalised
        WHERE text <> '' AND text <> 'order_id,customer_hash,purchase_date,purchase_time,origin_hash,destination_hash,return_origin_hash,return_destination_hash,carrier_hash,return_carrier_hash,gmv,tickets'
    ),
    tokenised AS (
        SELECT *,
               CASE WHEN regexp_full_match(padded, '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*|),)*')
                    THEN list_transform(regexp_extract_all(padded, '("(?:[^"]|"")*"|[^,"][^,]*|),', 1),
                                        lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, ''))
               END AS f
        FROM candidate
    ),
    checked AS (
        SELECT *,
               CASE WHEN f IS NULL OR len(f) <> 12 THEN 'field_count'
                    WHEN f[1] IS NULL THEN 'missing_order_id'
                    WHEN NOT coalesce(regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                      AND strftime(try_strptime(f[3], '%Y-%m-%d'), '%Y-%m-%d') = f[3], false) THEN 'bad_date'
                    WHEN NOT (f[11] IS NULL OR f[11] = 'NaN' OR coalesce(regexp_full_match(f[11], '[+-]?[0-9]+(\.[0-9]+)?'), false)) THEN 'bad_gmv'
                    WHEN NOT coalesce(regexp_full_match(f[12], '[+-]?[0-9]+') AND TRY_CAST(f[12] AS BIGINT) IS NOT NULL, false) THEN 'bad_tickets'
               END AS reason
        FROM tokenised
    ),
    ingested AS (
        SELECT f[1] AS order_id, f[2] AS customer_hash, f[3] AS purchase_date, f[4] AS purchase_time, f[5] AS origin_hash,
               f[6] AS destination_hash, f[7] AS return_origin_hash, f[8] AS return_destination_hash, f[9] AS carrier_hash,
               f[10] AS return_carrier_hash, CAST(f[11] AS DOUBLE) AS gmv, CAST(f[12] AS BIGINT) AS tickets,
               received_at AS loaded_at, file_name, line_no
        FROM checked WHERE reason IS NULL
    )
"""

UPLOAD_QUERIES = {
    "customer_refresh_job": """
        , versions AS (
            SELECT *, 0 AS uploaded, NULL AS file_name, NULL AS line_no FROM purchases
            UNION ALL BY NAME SELECT *, 1 AS uploaded FROM ingested
        ),
        placed AS (
            SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, uploaded DESC, file_name DESC NULLS LAST, line_no DESC NULLS LAST,
                       customer_hash DESC NULLS LAST, purchase_date DESC, purchase_time DESC NULLS LAST, origin_hash DESC NULLS LAST, destination_hash DESC NULLS LAST,
                       return_origin_hash DESC NULLS LAST, return_destination_hash DESC NULLS LAST, carrier_hash DESC NULLS LAST,
                       return_carrier_hash DESC NULLS LAST, gmv DESC NULLS LAST, tickets DESC) AS place,
                   row_number() OVER (PARTITION BY order_id, uploaded ORDER BY loaded_at DESC, customer_hash DESC NULLS LAST, purchase_date DESC,
                       purchase_time DESC NULLS LAST, origin_hash DESC NULLS LAST, destination_hash DESC NULLS LAST, return_origin_hash DESC NULLS LAST,
                       return_destination_hash DESC NULLS LAST, carrier_hash DESC NULLS LAST, return_carrier_hash DESC NULLS LAST, gmv DESC NULLS LAST, tickets DESC) AS own_place,
                   coalesce(origin_hash, '0') AS o, coalesce(destination_hash, '0') AS d, coalesce(return_destination_hash, '0') AS r,
                   coalesce(carrier_hash, '0') AS k, CASE WHEN gmv IS NULL OR isnan(gmv) THEN 0 ELSE gmv END AS g
            FROM versions
        ),
        valid AS (
            SELECT * FROM placed WHERE NOT coalesce(NOT isnan(gmv) AND gmv <= 0, false) AND o <> d AND (r = '0' OR (r = o AND tickets <> 1))
        ),
        now AS (SELECT * FROM valid WHERE place = 1),
        replaced AS (SELECT order_id FROM placed WHERE place = 1 AND uploaded = 1),
        refreshed AS (
            SELECT DISTINCT customer_hash FROM valid SEMI JOIN replaced USING (order_id) WHERE place = 1 OR (uploaded = 0 AND own_place = 1)
        ),
        most AS (SELECT customer_hash, max(g) AS g FROM (SELECT customer_hash, k, sum(g) AS g FROM now GROUP BY ALL) GROUP BY ALL)
        SELECT n.customer_hash, count(*) AS bookings, sum(n.g) AS gmv_total, CAST(sum(n.tickets) AS BIGINT) AS tickets_total,
               min(CAST(n.purchase_date AS DATE)) AS first_purchase, max(CAST(n.purchase_date AS DATE)) AS last_purchase,
               count(DISTINCT n.d) AS destinations, CASE WHEN sum(n.g) > 0 THEN max(m.g) / sum(n.g) END AS loyalty_score,
               CAST(coalesce(bool_or(f.hit), false) AS INTEGER) AS refreshed
        FROM now n JOIN most m ON n.customer_hash IS NOT DISTINCT FROM m.customer_hash
        LEFT JOIN (SELECT customer_hash, true AS hit FROM refreshed) f ON n.customer_hash IS NOT DISTINCT FROM f.customer_hash
        GROUP BY n.customer_hash
    """,
    "bronze_ingest": "SELECT * FROM ingested",
    "upload_quarantine": "SELECT file_name, line_no, reason, line FROM checked WHERE reason IS NOT NULL",
    "bronze_append": """
        SELECT * FROM purchases
        UNION ALL
        SELECT order_id, customer_hash, purchase_date, purchase_time, origin_hash, destination_hash, return_origin_hash,
               return_destination_hash, carrier_hash, return_carrier_hash, gmv, tickets, loaded_at
        FROM ingested
    """,
    "purchases_latest_merge": """
        SELECT order_id, customer_hash, purchase_date, purchase_time, origin_hash, destination_hash, return_origin_hash,
               return_destination_hash, carrier_hash, return_carrier_hash, gmv, tickets, loaded_at
        FROM (
            SELECT *, row_number() OVER (
                       PARTITION BY order_id
                       ORDER BY loaded_at DESC, source DESC, file_name DESC NULLS LAST, line_no DESC NULLS LAST,
                                customer_hash DESC NULLS LAST, purchase_date DESC NULLS LAST, purchase_time DESC NULLS LAST,
                                origin_hash DESC NULLS LAST, destination_hash DESC NULLS LAST,
                                return_origin_hash DESC NULLS LAST, return_destination_hash DESC NULLS LAST,
                                carrier_hash DESC NULLS LAST, return_carrier_hash DESC NULLS LAST, gmv DESC NULLS LAST,
                                tickets DESC NULLS LAST
                   ) AS rn
            FROM (
                SELECT *, 0 AS source, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no FROM purchases
                UNION ALL
                SELECT order_id, customer_hash, purchase_date, purchase_time, origin_hash, destination_hash,
                       return_origin_hash, return_destination_hash, carrier_hash, return_carrier_hash, gmv, tickets,
                       loaded_at, 1, file_name, line_no
                FROM ingested
            )
        ) WHERE rn = 1
    """,
}

LAYER_QUERIES["dictionary_extend"] = """
    WITH fresh AS (
        SELECT f.* FROM first_seen f
        WHERE f.rn = 1 AND NOT EXISTS (SELECT 1 FROM hash_codes h WHERE h.code_domain = f.code_domain AND h.hash = f.hash)
    ), top AS (SELECT code_domain, max(code) AS mx FROM hash_codes GROUP BY code_domain)
    SELECT code_domain, hash, CAST(code AS BIGINT) AS code FROM hash_codes
    UNION ALL
    SELECT n.code_domain, n.hash,
           CAST(coalesce(t.mx, -1) + row_number() OVER (
               PARTITION BY n.code_domain
               ORDER BY n.ci, n.loaded_at NULLS FIRST, n.order_id NULLS FIRST, n.customer_hash NULLS FIRST,
                        n.purchase_date NULLS FIRST, n.purchase_time NULLS FIRST, n.origin_hash NULLS FIRST,
                        n.destination_hash NULLS FIRST, n.return_origin_hash NULLS FIRST,
                        n.return_destination_hash NULLS FIRST, n.carrier_hash NULLS FIRST,
                        n.return_carrier_hash NULLS FIRST, n.gmv NULLS FIRST, n.tickets NULLS FIRST
           ) AS BIGINT) AS code
    FROM fresh n LEFT JOIN top t ON t.code_domain = n.code_domain
"""

_PAIRS = [(a, b) for i, a in enumerate(_FEATURES) for b in _FEATURES[i:]]
_PAIR_ROWS = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM gold "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b in _PAIRS
)
STAT_QUERIES["pearson_matrix"] = f"""
    WITH p AS ({_PAIR_ROWS}),
    s AS (SELECT feature_a, feature_b,
                 CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
                      THEN greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)))) END AS r
          FROM p GROUP BY feature_a, feature_b)
    SELECT feature_a, feature_b, r FROM s
    UNION ALL
    SELECT feature_b, feature_a, r FROM s WHERE feature_a <> feature_b
"""

_SKEW = "CASE WHEN count({v}) < 3 THEN NULL WHEN var_pop({v}) = 0 THEN 0.0 ELSE skewness({v}) END"
STAT_QUERIES["log_skew_comparison"] = f"""
    WITH s AS (
        SELECT feature, {_SKEW.format(v="value")} AS skew_before,
               {_SKEW.format(v="CASE WHEN value > -1 THEN ln(1 + value) END")} AS skew_after
        FROM ({_LONG}) GROUP BY feature
    )
    SELECT feature, skew_before, skew_after FROM s WHERE abs(skew_before) > 1
"""
STAT_QUERIES["feature_histograms"] = f"""
    WITH l AS ({_LONG}),
    skewed AS (SELECT feature FROM l GROUP BY feature HAVING abs({_SKEW.format(v="value")}) > 1),
    v AS (
        SELECT l.feature, 'raw' AS form, l.value FROM l JOIN skewed USING (feature) WHERE l.value IS NOT NULL
        UNION ALL
        SELECT l.feature, 'log', ln(1 + l.value) FROM l JOIN skewed USING (feature) WHERE l.value > -1
    ),
    r AS (SELECT feature, form, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 50.0 AS w
          FROM v GROUP BY feature, form),
    b AS (SELECT v.feature, v.form,
                 CASE WHEN r.hi = r.lo THEN 1 ELSE CAST(least(floor((v.value - r.lo) / r.w) + 1, 50) AS INTEGER) END AS bin
          FROM v JOIN r USING (feature, form)),
    c AS (SELECT feature, form, bin, count(*) AS n FROM b GROUP BY ALL),
    g AS (SELECT r.feature, r.form, CAST(k AS INTEGER) AS bin,
                 CASE WHEN r.hi = r.lo THEN r.lo ELSE r.lo + (k - 1) * r.w END AS low,
                 CASE WHEN r.hi = r.lo THEN r.lo ELSE r.lo + k * r.w END AS high
          FROM r, range(1, 51) t(k) WHERE r.hi <> r.lo OR k = 1)
    SELECT g.feature, g.form, g.bin, g.low, g.high, CAST(coalesce(c.n, 0) AS BIGINT) AS n
    FROM g LEFT JOIN c USING (feature, form, bin)
"""

# Statements that read the tables directly, without the layer definitions.
TABLE_QUERIES = {
    "dictionary_apply": """
        SELECT p.order_id, p.loaded_at,
               CASE WHEN p.origin_hash IS NULL OR p.origin_hash = '0' THEN '0' WHEN h1.code IS NULL THEN 'Cidade_NA'
                    ELSE 'Cidade_' || CAST(h1.code AS VARCHAR) END AS origin,
               CASE WHEN p.destination_hash IS NULL OR p.destination_hash = '0' THEN '0' WHEN h2.code IS NULL THEN 'Cidade_NA'
                    ELSE 'Cidade_' || CAST(h2.code AS VARCHAR) END AS destination,
               CASE WHEN p.return_origin_hash IS NULL OR p.return_origin_hash = '0' THEN '0' WHEN h3.code IS NULL THEN 'Cidade_NA'
                    ELSE 'Cidade_' || CAST(h3.code AS VARCHAR) END AS return_origin,
               CASE WHEN p.return_destination_hash IS NULL OR p.return_destination_hash = '0' THEN '0'
                    WHEN h4.code IS NULL THEN 'Cidade_NA' ELSE 'Cidade_' || CAST(h4.code AS VARCHAR) END AS return_destination,
               CASE WHEN p.carrier_hash IS NULL OR p.carrier_hash = '0' THEN '0' WHEN k1.code IS NULL THEN 'Empresa_NA'
                    ELSE 'Empresa_' || CAST(k1.code AS VARCHAR) END AS carrier,
               CASE WHEN p.return_carrier_hash IS NULL OR p.return_carrier_hash = '0' THEN '0' WHEN k2.code IS NULL THEN 'Empresa_NA'
                    ELSE 'Empresa_' || CAST(k2.code AS VARCHAR) END AS return_carrier
        FROM purchases p
        LEFT JOIN hash_codes h1 ON h1.code_domain = 'city' AND h1.hash = p.origin_hash
        LEFT JOIN hash_codes h2 ON h2.code_domain = 'city' AND h2.hash = p.destination_hash
        LEFT JOIN hash_codes h3 ON h3.code_domain = 'city' AND h3.hash = p.return_origin_hash
        LEFT JOIN hash_codes h4 ON h4.code_domain = 'city' AND h4.hash = p.return_destination_hash
        LEFT JOIN hash_codes k1 ON k1.code_domain = 'carrier' AND k1.hash = p.carrier_hash
        LEFT JOIN hash_codes k2 ON k2.code_domain = 'carrier' AND k2.hash = p.return_carrier_hash
    """,
    "order_version_conflicts": """
        SELECT order_id, CAST(sum(c) AS BIGINT) AS rows, count(*) AS versions, min(f) AS first_loaded, max(l) AS last_loaded
        FROM (
            SELECT order_id, customer_hash, purchase_date, purchase_time, origin_hash, destination_hash, return_origin_hash,
                   return_destination_hash, carrier_hash, return_carrier_hash, gmv, tickets,
                   count(*) AS c, min(loaded_at) AS f, max(loaded_at) AS l
            FROM purchases GROUP BY ALL
        ) GROUP BY order_id HAVING count(*) >= 2
    """,
    "duplicate_rows": """
        SELECT 'all_columns' AS scope, (SELECT count(*) FROM purchases) AS rows,
               (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS duplicates
        UNION ALL
        SELECT 'business_columns', (SELECT count(*) FROM purchases),
               (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM purchases))
    """,
    "late_arrivals": """
        SELECT month, count(*) AS rows, count(*) FILTER (WHERE late > 3) AS late_rows, CAST(max(late) AS INTEGER) AS max_lateness,
               count(*) FILTER (WHERE late > 3) / count(*) AS late_share
        FROM (
            SELECT CAST(date_trunc('month', CAST(strptime(purchase_date, '%Y-%m-%d') AS DATE)) AS DATE) AS month,
                   date_diff('day', CAST(strptime(purchase_date, '%Y-%m-%d') AS DATE), CAST(loaded_at AS DATE)) AS late
            FROM purchases
        ) GROUP BY month
    """,
    "table_profile": """
        SELECT c.column, CAST(c.position AS INTEGER) AS position, c.data_type, CAST(c.non_null AS BIGINT) AS non_null,
               (SELECT count(*) FROM purchases) AS rows
        FROM (
            SELECT unnest([
                {'column': 'order_id', 'position': 1, 'data_type': 'string', 'non_null': count(order_id)},
                {'column': 'customer_hash', 'position': 2, 'data_type': 'string', 'non_null': count(customer_hash)},
                {'column': 'purchase_date', 'position': 3, 'data_type': 'string', 'non_null': count(purchase_date)},
                {'column': 'purchase_time', 'position': 4, 'data_type': 'string', 'non_null': count(purchase_time)},
                {'column': 'origin_hash', 'position': 5, 'data_type': 'string', 'non_null': count(origin_hash)},
                {'column': 'destination_hash', 'position': 6, 'data_type': 'string', 'non_null': count(destination_hash)},
                {'column': 'return_origin_hash', 'position': 7, 'data_type': 'string', 'non_null': count(return_origin_hash)},
                {'column': 'return_destination_hash', 'position': 8, 'data_type': 'string', 'non_null': count(return_destination_hash)},
                {'column': 'carrier_hash', 'position': 9, 'data_type': 'string', 'non_null': count(carrier_hash)},
                {'column': 'return_carrier_hash', 'position': 10, 'data_type': 'string', 'non_null': count(return_carrier_hash)},
                {'column': 'gmv', 'position': 11, 'data_type': 'double', 'non_null': count(*) FILTER (WHERE gmv IS NOT NULL AND NOT isnan(gmv))},
                {'column': 'tickets', 'position': 12, 'data_type': 'bigint', 'non_null': count(tickets)},
                {'column': 'loaded_at', 'position': 13, 'data_type': 'timestamp_ntz', 'non_null': count(loaded_at)}
            ], recursive := true)
            FROM purchases
        ) c
    """,
    "null_counts": """
        SELECT c.column, CAST(c.nulls AS BIGINT) AS nulls FROM (
            SELECT unnest([
                {'column': 'order_id', 'nulls': count(*) - count(order_id)},
                {'column': 'customer_hash', 'nulls': count(*) - count(customer_hash)},
                {'column': 'purchase_date', 'nulls': count(*) - count(purchase_date)},
                {'column': 'purchase_time', 'nulls': count(*) - count(purchase_time)},
                {'column': 'origin_hash', 'nulls': count(*) - count(origin_hash)},
                {'column': 'destination_hash', 'nulls': count(*) - count(destination_hash)},
                {'column': 'return_origin_hash', 'nulls': count(*) - count(return_origin_hash)},
                {'column': 'return_destination_hash', 'nulls': count(*) - count(return_destination_hash)},
                {'column': 'carrier_hash', 'nulls': count(*) - count(carrier_hash)},
                {'column': 'return_carrier_hash', 'nulls': count(*) - count(return_carrier_hash)},
                {'column': 'gmv', 'nulls': count(*) FILTER (WHERE gmv IS NULL OR isnan(gmv))},
                {'column': 'tickets', 'nulls': count(*) - count(tickets)},
                {'column': 'loaded_at', 'nulls': count(*) - count(loaded_at)}
            ], recursive := true)
            FROM purchases
        ) c
    """,
}


def with_layers(statement: str) -> str:
    """A statement preceded by the layer definitions (its own definitions, if any, join the list)."""
    body = statement.strip()
    if body[:5].upper() == "WITH ":
        return "WITH " + PURCHASE_LAYERS.strip() + ",\n" + body[5:]
    return "WITH " + PURCHASE_LAYERS.strip() + "\n" + body


def with_uploads(statement: str) -> str:
    """A statement preceded by the upload parsing definitions."""
    return "WITH " + _UPLOAD_PARSE.strip() + "\n" + statement.strip()


def statements() -> dict[str, str]:
    out = {name: with_layers(sql) for name, sql in {**LAYER_QUERIES, **STAT_QUERIES}.items()}
    out.update({name: with_uploads(sql) for name, sql in UPLOAD_QUERIES.items()})
    out.update({name: sql.strip() for name, sql in TABLE_QUERIES.items()})
    return out
