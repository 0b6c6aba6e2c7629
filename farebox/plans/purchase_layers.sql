-- The purchase layers in DuckDB SQL, as common table expressions over the
-- tables purchases, holidays, hash_codes and upload_lines. Each query's own
-- statement follows these definitions; together they state independently
-- what the Spark layers compute.
seen AS (
    SELECT 'city' AS code_domain, 0 AS ci, origin_hash AS hash, * FROM purchases
    UNION ALL SELECT 'city', 1, destination_hash, * FROM purchases
    UNION ALL SELECT 'city', 2, return_origin_hash, * FROM purchases
    UNION ALL SELECT 'city', 3, return_destination_hash, * FROM purchases
    UNION ALL SELECT 'carrier', 0, carrier_hash, * FROM purchases
    UNION ALL SELECT 'carrier', 1, return_carrier_hash, * FROM purchases
),
first_seen AS (
    SELECT code_domain, hash, ci, loaded_at, order_id, customer_hash, purchase_date, purchase_time, origin_hash,
           destination_hash, return_origin_hash, return_destination_hash, carrier_hash, return_carrier_hash, gmv, tickets,
           row_number() OVER (
               PARTITION BY code_domain, hash
               ORDER BY ci, loaded_at NULLS FIRST, order_id NULLS FIRST, customer_hash NULLS FIRST,
                        purchase_date NULLS FIRST, purchase_time NULLS FIRST, origin_hash NULLS FIRST,
                        destination_hash NULLS FIRST, return_origin_hash NULLS FIRST,
                        return_destination_hash NULLS FIRST, carrier_hash NULLS FIRST,
                        return_carrier_hash NULLS FIRST, gmv NULLS FIRST, tickets NULLS FIRST
           ) AS rn
    FROM seen
    WHERE hash IS NOT NULL AND hash <> '0'
),
dictionary AS (
    SELECT code_domain, hash,
           CAST(row_number() OVER (
               PARTITION BY code_domain
               ORDER BY ci, loaded_at NULLS FIRST, order_id NULLS FIRST, customer_hash NULLS FIRST,
                        purchase_date NULLS FIRST, purchase_time NULLS FIRST, origin_hash NULLS FIRST,
                        destination_hash NULLS FIRST, return_origin_hash NULLS FIRST,
                        return_destination_hash NULLS FIRST, carrier_hash NULLS FIRST,
                        return_carrier_hash NULLS FIRST, gmv NULLS FIRST, tickets NULLS FIRST
           ) - 1 AS BIGINT) AS code
    FROM first_seen
    WHERE rn = 1
),
customer_codes AS (
    SELECT customer_hash, 'Cliente_' || CAST(row_number() OVER (ORDER BY customer_hash) - 1 AS VARCHAR) AS customer_id
    FROM (SELECT DISTINCT customer_hash FROM purchases WHERE customer_hash IS NOT NULL)
    UNION ALL
    SELECT NULL, 'Cliente_-1' WHERE EXISTS (SELECT 1 FROM purchases WHERE customer_hash IS NULL)
),
typed AS (
    SELECT *, CAST(strptime(purchase_date, '%Y-%m-%d') AS DATE) AS pdate FROM purchases
),
decoded AS (
    SELECT p.order_id,
           CASE WHEN p.customer_hash IS NULL THEN 'Cliente_-1' ELSE cc.customer_id END AS customer_id,
           p.pdate AS purchase_date,
           p.purchase_time,
           CASE WHEN p.origin_hash IS NULL OR p.origin_hash = '0' THEN '0'
                WHEN d1.code IS NULL THEN 'Cidade_NA' ELSE 'Cidade_' || CAST(d1.code AS VARCHAR) END AS origin,
           CASE WHEN p.destination_hash IS NULL OR p.destination_hash = '0' THEN '0'
                WHEN d2.code IS NULL THEN 'Cidade_NA' ELSE 'Cidade_' || CAST(d2.code AS VARCHAR) END AS destination,
           CASE WHEN p.return_origin_hash IS NULL OR p.return_origin_hash = '0' THEN '0'
                WHEN d3.code IS NULL THEN 'Cidade_NA' ELSE 'Cidade_' || CAST(d3.code AS VARCHAR) END AS return_origin,
           CASE WHEN p.return_destination_hash IS NULL OR p.return_destination_hash = '0' THEN '0'
                WHEN d4.code IS NULL THEN 'Cidade_NA' ELSE 'Cidade_' || CAST(d4.code AS VARCHAR) END AS return_destination,
           CASE WHEN p.carrier_hash IS NULL OR p.carrier_hash = '0' THEN '0'
                WHEN e1.code IS NULL THEN 'Empresa_NA' ELSE 'Empresa_' || CAST(e1.code AS VARCHAR) END AS carrier,
           CASE WHEN p.return_carrier_hash IS NULL OR p.return_carrier_hash = '0' THEN '0'
                WHEN e2.code IS NULL THEN 'Empresa_NA' ELSE 'Empresa_' || CAST(e2.code AS VARCHAR) END AS return_carrier,
           CASE WHEN isnan(p.gmv) THEN NULL ELSE p.gmv END AS gmv,
           CAST(p.tickets AS SMALLINT) AS tickets,
           CASE WHEN p.pdate < DATE '2020-03-11' THEN 'pre-covid'
                WHEN p.pdate <= DATE '2023-05-05' THEN 'durante-covid' ELSE 'pos-covid' END AS regime,
           p.loaded_at
    FROM typed p
    LEFT JOIN customer_codes cc ON p.customer_hash = cc.customer_hash
    LEFT JOIN dictionary d1 ON d1.code_domain = 'city' AND d1.hash = p.origin_hash
    LEFT JOIN dictionary d2 ON d2.code_domain = 'city' AND d2.hash = p.destination_hash
    LEFT JOIN dictionary d3 ON d3.code_domain = 'city' AND d3.hash = p.return_origin_hash
    LEFT JOIN dictionary d4 ON d4.code_domain = 'city' AND d4.hash = p.return_destination_hash
    LEFT JOIN dictionary e1 ON e1.code_domain = 'carrier' AND e1.hash = p.carrier_hash
    LEFT JOIN dictionary e2 ON e2.code_domain = 'carrier' AND e2.hash = p.return_carrier_hash
),
flagged AS (
    SELECT *,
           CASE WHEN gmv <= 0 THEN 'gmv_nonpositive'
                WHEN origin = destination THEN 'same_endpoints'
                WHEN return_destination <> '0' AND return_destination <> origin THEN 'inconsistent_return'
                WHEN tickets = 1 AND return_destination <> '0' THEN 'single_ticket_return' END AS reject_reason
    FROM decoded
),
clean AS (
    SELECT * EXCLUDE (reject_reason) FROM flagged WHERE reject_reason IS NULL
),
national_calendar AS (
    SELECT holiday_date, array_to_string(list_sort(list_distinct(list(holiday_name))), '; ') AS holiday_name
    FROM holidays WHERE kind = 'national' GROUP BY holiday_date
),
report_calendar AS (
    SELECT * FROM national_calendar WHERE year(holiday_date) BETWEEN 2013 AND 2024
),
silver_calendar AS (
    SELECT c.* FROM national_calendar c,
         (SELECT min(year(purchase_date)) AS lo, max(year(purchase_date)) AS hi FROM clean) b
    WHERE year(c.holiday_date) BETWEEN b.lo AND b.hi
),
pre_holiday_dates AS (
    SELECT DISTINCT CAST(holiday_date - CAST(k AS INTEGER) AS DATE) AS d FROM silver_calendar, range(0, 6) t(k)
),
ordered AS (
    SELECT *,
           CAST(row_number() OVER (
               ORDER BY purchase_date, order_id, loaded_at, customer_id NULLS FIRST, purchase_time NULLS FIRST,
                        origin, destination, return_origin, return_destination, carrier, return_carrier,
                        gmv NULLS FIRST, tickets NULLS FIRST, regime
           ) - 1 AS BIGINT) AS row_number,
           count(*) OVER () AS n_clean
    FROM clean
),
silver_base AS (
    SELECT o.*,
           CAST(year(o.purchase_date) AS SMALLINT) AS year,
           CAST(month(o.purchase_date) AS TINYINT) AS month,
           CAST(day(o.purchase_date) AS TINYINT) AS day,
           CAST(isodow(o.purchase_date) - 1 AS TINYINT) AS weekday,
           CAST(CASE WHEN isodow(o.purchase_date) IN (6, 7) THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
           CAST(CASE WHEN h.holiday_date IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS is_holiday,
           CAST(CASE WHEN w.d IS NOT NULL THEN 1 ELSE 0 END AS TINYINT) AS pre_holiday_5d,
           CASE WHEN regexp_full_match(o.purchase_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 AND TRY_CAST(split_part(o.purchase_time, ':', 1) AS INTEGER) <= 23
                 AND TRY_CAST(split_part(o.purchase_time, ':', 2) AS INTEGER) <= 59
                 AND TRY_CAST(split_part(o.purchase_time, ':', 3) AS INTEGER) <= 59
                THEN TRY_CAST(split_part(o.purchase_time, ':', 1) AS INTEGER) END AS hour,
           o.origin || ' -> ' || o.destination AS route,
           CASE WHEN o.return_destination = '0' THEN 'Sem Volta'
                ELSE o.return_origin || ' -> ' || o.return_destination END AS return_route,
           o.carrier || ' + ' || o.return_carrier AS carrier_pair,
           CAST(CASE WHEN o.carrier = o.return_carrier AND o.return_carrier <> '0' THEN 1 ELSE 0 END AS TINYINT) AS same_carrier,
           CAST(CASE WHEN o.return_destination <> '0' AND o.return_origin = o.destination
                      AND o.return_destination = o.origin THEN 1 ELSE 0 END AS TINYINT) AS mirrored_route,
           CASE WHEN o.row_number >= o.n_clean - o.n_clean // 5 THEN 'test'
                WHEN o.row_number >= o.n_clean - o.n_clean // 5 - o.n_clean // 10 THEN 'val'
                ELSE 'train' END AS split
    FROM ordered o
    LEFT JOIN (SELECT DISTINCT holiday_date FROM silver_calendar) h ON h.holiday_date = o.purchase_date
    LEFT JOIN pre_holiday_dates w ON w.d = o.purchase_date
),
silver AS (
    SELECT row_number, order_id, customer_id, purchase_date, purchase_time, origin, destination, return_origin,
           return_destination, carrier, return_carrier, gmv, tickets, regime, loaded_at, year, month, day, weekday,
           is_weekend, is_holiday, pre_holiday_5d, hour,
           CASE WHEN hour BETWEEN 0 AND 5 THEN 'Madrugada' WHEN hour BETWEEN 6 AND 11 THEN 'Manhã'
                WHEN hour BETWEEN 12 AND 17 THEN 'Tarde' WHEN hour BETWEEN 18 AND 23 THEN 'Noite' END AS day_part,
           CASE WHEN tickets = 1 THEN '1 Ticket' WHEN tickets = 2 THEN '2 Tickets' WHEN tickets = 3 THEN '3 Tickets'
                WHEN tickets BETWEEN 4 AND 5 THEN '4-5 Tickets' WHEN tickets BETWEEN 6 AND 100 THEN '6+ Tickets' END AS ticket_band,
           route, return_route, carrier_pair, same_carrier, mirrored_route, split
    FROM silver_base
),
route_counts AS (
    SELECT route, count(*) AS popularity FROM silver WHERE split = 'train' GROUP BY route
),
train AS (
    SELECT s.*, CAST(coalesce(rc.popularity, 0) AS BIGINT) AS route_popularity
    FROM silver s LEFT JOIN route_counts rc ON rc.route = s.route
    WHERE s.split = 'train'
),
validation AS (
    SELECT * FROM silver WHERE split = 'val'
),
cutoff AS (
    SELECT max(purchase_date) AS cutoff FROM train
),
customer_main AS (
    SELECT customer_id,
           coalesce(CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS gmv_total,
           CASE WHEN count(gmv) > 0 THEN CAST(sum(CAST(gmv AS DECIMAL(18, 2))) AS DOUBLE) / count(gmv) END AS gmv_mean,
           count(gmv) AS purchases,
           CAST(sum(tickets) AS BIGINT) AS tickets_total,
           avg(tickets) AS tickets_mean,
           min(purchase_date) AS first_purchase,
           max(purchase_date) AS last_purchase,
           count(DISTINCT destination) AS destinations,
           CAST(sum(pre_holiday_5d) AS BIGINT) AS pre_holiday_purchases,
           CAST(sum(mirrored_route) AS BIGINT) AS round_trips,
           avg(is_weekend) AS weekend_share,
           avg(route_popularity) AS route_popularity_mean
    FROM train GROUP BY customer_id
),
customer_mode AS (
    SELECT customer_id, regime AS modal_regime FROM (
        SELECT customer_id, regime,
               row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, regime) AS rn
        FROM train GROUP BY customer_id, regime
    ) WHERE rn = 1
),
customer_carrier AS (
    SELECT customer_id, count(*) AS carriers,
           CASE WHEN sum(spend) <> 0 THEN CAST(max(spend) AS DOUBLE) / CAST(sum(spend) AS DOUBLE) END AS loyalty_score
    FROM (SELECT customer_id, carrier, sum(CAST(gmv AS DECIMAL(18, 2))) AS spend FROM train GROUP BY customer_id, carrier)
    GROUP BY customer_id
),
gold AS (
    SELECT m.customer_id, m.gmv_total, m.gmv_mean, m.purchases, m.tickets_total, m.tickets_mean, m.first_purchase,
           m.last_purchase, m.destinations, c.carriers, m.pre_holiday_purchases, m.round_trips, m.weekend_share,
           m.route_popularity_mean, coalesce(md.modal_regime, 'N/A') AS modal_regime,
           CAST(date_diff('day', m.last_purchase, k.cutoff) AS BIGINT) AS recency_days,
           CAST(date_diff('day', m.first_purchase, m.last_purchase) AS BIGINT) AS lifetime_days,
           CAST(m.purchases > 1 AS BIGINT) AS is_repeat,
           CASE WHEN m.purchases > 0 THEN round_even(CAST(m.pre_holiday_purchases AS DOUBLE) / m.purchases, 4) END AS holiday_share,
           CASE WHEN m.purchases > 0 THEN round_even(CAST(m.round_trips AS DOUBLE) / m.purchases, 4) END AS round_trip_share,
           c.loyalty_score
    FROM customer_main m
    JOIN customer_carrier c ON c.customer_id = m.customer_id
    LEFT JOIN customer_mode md ON md.customer_id = m.customer_id
    CROSS JOIN cutoff k
)
