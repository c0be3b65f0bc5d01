-- Shared CTEs (DuckDB): silver relations, the sales fact and the marts,
-- written independently of the Spark jobs.  Every query file is appended
-- to this prefix.  Reporting date 2025-01-01; money is integral.
WITH
s_customers_all AS (
    SELECT
        customerID AS customer_id,
        array_to_string(list_transform(string_split(trim(first_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name,
        array_to_string(list_transform(string_split(trim(last_name, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
        lower(trim(email_address, ' ')) AS email_address,
        trim(phone_number, ' ') AS phone_number,
        trim(address, ' ') AS address,
        array_to_string(list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city,
        array_to_string(list_transform(string_split(trim(state, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS state,
        array_to_string(list_transform(string_split(trim(country, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS country,
        array_to_string(list_transform(string_split(trim(continent, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS continent,
        postal_zip_code,
        CASE WHEN lower(trim(gender, ' ')) IN ('female', 'f') THEN 'Female'
             WHEN lower(trim(gender, ' ')) IN ('male', 'm') THEN 'Male'
             ELSE 'Unknown' END AS gender,
        customer_loyalty_score
    FROM sales_customers
    WHERE customerID IS NOT NULL
),
s_customers_named AS (
    SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
           email_address, phone_number, address, city, state, country, continent,
           postal_zip_code, gender, customer_loyalty_score
    FROM s_customers_all
),
s_customers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY first_name ASC NULLS LAST, last_name ASC NULLS LAST, full_name ASC NULLS LAST,
                     email_address ASC NULLS LAST, phone_number ASC NULLS LAST, address ASC NULLS LAST,
                     city ASC NULLS LAST, state ASC NULLS LAST, country ASC NULLS LAST,
                     continent ASC NULLS LAST, postal_zip_code ASC NULLS LAST, gender ASC NULLS LAST,
                     customer_loyalty_score ASC NULLS LAST) AS rn
        FROM s_customers_named)
    WHERE rn = 1
),
s_franchises AS (
    SELECT
        franchiseID AS franchise_id,
        trim(name, ' ') AS franchise_name,
        array_to_string(list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city,
        array_to_string(list_transform(string_split(trim(district, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS district,
        trim(zipcode, ' ') AS zipcode,
        array_to_string(list_transform(string_split(trim(country, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS country,
        upper(trim(size, ' ')) AS franchise_size,
        longitude, latitude,
        supplierID AS supplier_id
    FROM sales_franchises
    WHERE franchiseID IS NOT NULL
),
s_suppliers AS (
    SELECT
        supplierID AS supplier_id,
        trim(name, ' ') AS supplier_name,
        lower(trim(ingredient, ' ')) AS ingredient,
        array_to_string(list_transform(string_split(trim(continent, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS continent,
        array_to_string(list_transform(string_split(trim(city, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city,
        array_to_string(list_transform(string_split(trim(district, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS district,
        upper(trim(size, ' ')) AS supplier_size,
        longitude, latitude,
        coalesce(upper(trim(approved, ' ')) = 'Y', false) AS is_approved
    FROM sales_suppliers
    WHERE supplierID IS NOT NULL
),
s_transactions AS (
    SELECT
        transactionID AS transaction_id,
        customerID AS customer_id,
        franchiseID AS franchise_id,
        dateTime AS transaction_ts,
        CAST(timezone('UTC', dateTime) AS DATE) AS transaction_date,
        trim(product, ' ') AS product,
        quantity,
        unitPrice AS unit_price,
        totalPrice AS total_price,
        lower(trim(paymentMethod, ' ')) AS payment_method,
        '**** **** **** ' || right(CAST(cardNumber AS VARCHAR), 4) AS card_number_masked,
        coalesce(totalPrice <> quantity * unitPrice, false) AS has_price_mismatch
    FROM sales_transactions
    WHERE transactionID IS NOT NULL AND customerID IS NOT NULL AND franchiseID IS NOT NULL
      AND quantity > 0 AND unitPrice >= 0
),
s_reviews_raw AS (
    SELECT
        new_id AS review_id,
        franchiseID AS franchise_id,
        review_date,
        trim(review, ' ') AS review_text,
        CAST(length(trim(review, ' ')) AS INTEGER) AS review_char_length,
        TRY_CAST(NULLIF(regexp_extract(review, '([0-5](?:[.][0-9])?) */ *5', 1), '') AS DOUBLE) AS star_rating
    FROM media_customer_reviews
    WHERE new_id IS NOT NULL
),
s_reviews AS (
    SELECT *,
        CASE WHEN star_rating IS NULL THEN 'Unrated'
             WHEN star_rating >= 4 THEN 'Positive'
             WHEN star_rating >= 2.5 THEN 'Neutral'
             ELSE 'Negative' END AS sentiment_bucket
    FROM s_reviews_raw
),
settled AS (
    SELECT k.* EXCLUDE (rn) REPLACE (
               CASE WHEN r.transactionID IS NULL THEN k.total_price ELSE r.totalPrice END AS total_price,
               coalesce(CASE WHEN r.transactionID IS NULL THEN k.total_price ELSE r.totalPrice END
                        <> quantity * unit_price, false) AS has_price_mismatch)
    FROM (SELECT *, row_number() OVER (
              PARTITION BY transaction_id
              ORDER BY customer_id, franchise_id, transaction_ts NULLS LAST, transaction_date NULLS LAST,
                       product NULLS LAST, quantity, unit_price, total_price NULLS LAST,
                       payment_method NULLS LAST, card_number_masked NULLS LAST, has_price_mismatch) AS rn
          FROM s_transactions) k
    LEFT JOIN (SELECT * FROM till_receipts
               QUALIFY row_number() OVER (PARTITION BY transactionID
                                          ORDER BY arrived_at DESC, receipt_id DESC) = 1) r
           ON r.transactionID = k.transaction_id
    WHERE k.rn = 1
),
fact AS (
    SELECT t.transaction_id, t.transaction_date, t.transaction_ts, t.customer_id,
           c.full_name AS customer_name, c.country AS customer_country,
           t.franchise_id, f.franchise_name, f.city AS franchise_city, f.country AS franchise_country,
           t.product, t.quantity, t.unit_price, t.total_price, t.payment_method, t.has_price_mismatch
    FROM s_transactions t
    LEFT JOIN s_customers c ON t.customer_id = c.customer_id
    LEFT JOIN s_franchises f ON t.franchise_id = f.franchise_id
),
fact_m AS (
    SELECT *, timezone('UTC', CAST(date_trunc('month', transaction_date) AS TIMESTAMP)) AS sales_month
    FROM fact
),
dim_franchises AS (
    SELECT f.franchise_id, f.franchise_name, f.city, f.district, f.zipcode, f.country,
           f.franchise_size, f.latitude, f.longitude, s.supplier_id, s.supplier_name,
           s.ingredient AS primary_ingredient, s.is_approved AS supplier_is_approved
    FROM s_franchises f LEFT JOIN s_suppliers s ON f.supplier_id = s.supplier_id
),
ltv_base AS (
    SELECT customer_id, customer_name, customer_country,
           min(transaction_date) AS first_purchase_date,
           max(transaction_date) AS last_purchase_date,
           count(DISTINCT transaction_id) AS total_orders,
           CAST(sum(total_price) AS BIGINT) AS lifetime_value
    FROM fact
    GROUP BY ALL
),
ltv AS (
    SELECT customer_id, customer_name, customer_country, first_purchase_date, last_purchase_date,
           total_orders, lifetime_value,
           CASE WHEN lifetime_value IS NULL THEN NULL
                ELSE sign(lifetime_value) * CAST((200 * abs(lifetime_value) + total_orders) // (2 * total_orders) AS DOUBLE) / 100 END AS avg_order_value,
           CAST(DATE '2025-01-01' - last_purchase_date AS INTEGER) AS days_since_last_purchase,
           CASE WHEN DATE '2025-01-01' - last_purchase_date <= 30 THEN 'Active'
                WHEN DATE '2025-01-01' - last_purchase_date <= 90 THEN 'At Risk'
                ELSE 'Churned' END AS customer_status,
           CASE WHEN lifetime_value >= 200 THEN 'High Value'
                WHEN lifetime_value >= 75 THEN 'Medium Value'
                ELSE 'Low Value' END AS value_segment
    FROM ltv_base
),
perf_base AS (
    SELECT franchise_id, franchise_name, franchise_city, franchise_country, sales_month,
           CAST(sum(total_price) AS BIGINT) AS total_revenue,
           CAST(sum(quantity) AS BIGINT) AS total_units_sold,
           count(DISTINCT transaction_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers
    FROM fact_m
    GROUP BY ALL
),
top_products AS (
    SELECT franchise_id, sales_month, product AS top_product FROM (
        SELECT franchise_id, sales_month, product,
               row_number() OVER (PARTITION BY franchise_id, sales_month
                                  ORDER BY sum(total_price) DESC NULLS LAST, product ASC NULLS LAST) AS rn
        FROM fact_m WHERE sales_month IS NOT NULL
        GROUP BY franchise_id, sales_month, product)
    WHERE rn = 1
),
perf AS (
    SELECT p.franchise_id, p.franchise_name, p.franchise_city, p.franchise_country, p.sales_month,
           p.total_revenue, p.total_units_sold, p.total_orders, p.unique_customers,
           CASE WHEN p.total_revenue IS NULL THEN NULL
                ELSE sign(p.total_revenue) * CAST((200 * abs(p.total_revenue) + p.total_orders) // (2 * p.total_orders) AS DOUBLE) / 100 END AS avg_order_value,
           t.top_product,
           CAST(rank() OVER (PARTITION BY p.sales_month ORDER BY p.total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank_in_month
    FROM perf_base p
    LEFT JOIN top_products t ON p.franchise_id = t.franchise_id AND p.sales_month = t.sales_month
),
prod_base AS (
    SELECT product,
           count(DISTINCT transaction_id) AS total_orders,
           CAST(sum(quantity) AS BIGINT) AS total_units_sold,
           CAST(sum(total_price) AS BIGINT) AS total_revenue,
           CAST(sum(unit_price) AS BIGINT) AS sum_unit_price,
           count(unit_price) AS n_unit_price,
           count(DISTINCT franchise_id) AS franchises_selling,
           count(DISTINCT customer_id) AS unique_customers
    FROM fact
    GROUP BY product
),
prod AS (
    SELECT product, total_orders, total_units_sold, total_revenue,
           CASE WHEN n_unit_price = 0 THEN NULL
                ELSE sign(sum_unit_price) * CAST((200 * abs(sum_unit_price) + n_unit_price) // (2 * n_unit_price) AS DOUBLE) / 100 END AS avg_unit_price,
           franchises_selling, unique_customers,
           CASE WHEN coalesce(sum(total_revenue) OVER (), 0) = 0 OR total_revenue IS NULL THEN NULL
                ELSE sign(total_revenue) * sign(sum(total_revenue) OVER ())
                     * CAST((200 * abs(100 * total_revenue) + abs(sum(total_revenue) OVER ())) // (2 * abs(sum(total_revenue) OVER ())) AS DOUBLE) / 100 END AS pct_of_total_revenue,
           CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
    FROM prod_base
),
review_totals AS (
    SELECT franchise_id,
           count(*) AS total_reviews,
           CAST(sum(CAST(round(star_rating * 10) AS BIGINT)) AS BIGINT) AS rating_tenths,
           count(star_rating) AS rated,
           count(*) FILTER (WHERE sentiment_bucket = 'Positive') AS positive_reviews,
           count(*) FILTER (WHERE sentiment_bucket = 'Neutral') AS neutral_reviews,
           count(*) FILTER (WHERE sentiment_bucket = 'Negative') AS negative_reviews,
           count(*) FILTER (WHERE sentiment_bucket = 'Unrated') AS unrated_reviews
    FROM s_reviews
    WHERE franchise_id IS NOT NULL
    GROUP BY franchise_id
),
rs_base AS (
    SELECT f.franchise_id, f.franchise_name, f.city, f.country,
           coalesce(r.total_reviews, 0) AS total_reviews,
           CASE WHEN coalesce(r.rated, 0) = 0 THEN NULL
                ELSE CAST((200 * r.rating_tenths + 10 * r.rated) // (20 * r.rated) AS DOUBLE) / 100 END AS avg_star_rating,
           coalesce(r.positive_reviews, 0) AS positive_reviews,
           coalesce(r.neutral_reviews, 0) AS neutral_reviews,
           coalesce(r.negative_reviews, 0) AS negative_reviews,
           coalesce(r.unrated_reviews, 0) AS unrated_reviews
    FROM s_franchises f LEFT JOIN review_totals r ON f.franchise_id = r.franchise_id
),
rs AS (
    SELECT *,
           CASE WHEN avg_star_rating IS NULL THEN 'No Reviews'
                WHEN avg_star_rating >= 4 THEN 'Strong Reputation'
                WHEN avg_star_rating >= 2.5 THEN 'Mixed Reputation'
                ELSE 'Poor Reputation' END AS reputation_tier
    FROM rs_base
)
,
ev_parsed AS (
    SELECT event_id, ts, source, detail_type, detail,
           CASE WHEN json_valid(detail) THEN detail END AS j
    FROM pipeline_events
),
ev_checked AS (
    SELECT event_id, ts, source, detail_type, detail,
           CASE WHEN source IS DISTINCT FROM 'airflow.dbt' THEN 'other_source'
                WHEN detail_type IS DISTINCT FROM 'DbtTaskFailed' THEN 'other_detail_type'
                WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed_detail'
                WHEN NOT coalesce(json_type(j, '$.dag_id') = 'VARCHAR'
                                  AND json_extract_string(j, '$.dag_id') <> ''
                                  AND json_type(j, '$.task_id') = 'VARCHAR'
                                  AND json_extract_string(j, '$.task_id') <> '', false)
                     THEN 'missing_ids' END AS reason,
           json_extract_string(j, '$.dag_id') AS dag_id,
           json_extract_string(j, '$.task_id') AS task_id,
           json_extract_string(j, '$.run_id') AS run_id,
           coalesce(CASE WHEN json_type(j, '$.try_number') IN ('BIGINT', 'UBIGINT')
                         THEN TRY_CAST(json_extract(j, '$.try_number') AS INTEGER) END, 1) AS try_number,
           coalesce(CASE WHEN json_type(j, '$.log_url') = 'VARCHAR'
                         THEN json_extract_string(j, '$.log_url') END, '') AS log_url
    FROM ev_parsed
),
fe AS (
    SELECT DISTINCT event_id, ts, dag_id, task_id, run_id, try_number, log_url
    FROM ev_checked WHERE reason IS NULL
),
fe_keyed AS (
    SELECT *, CAST(timezone('UTC', ts) AS DATE) AS claim_day,
           dag_id || '#' || task_id || '#' || strftime(CAST(timezone('UTC', ts) AS DATE), '%Y-%m-%d') AS attempt_key
    FROM fe
),
fpd_all AS (
    SELECT *, row_number() OVER (PARTITION BY attempt_key ORDER BY ts, event_id) = 1 AS admitted
    FROM fe_keyed
),
log_distinct AS (
    SELECT DISTINCT dag_id, run_id, task_id, try_number, line_no, message FROM task_log_lines
),
log_ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY dag_id, run_id, task_id, try_number ORDER BY line_no DESC) AS r,
           count(*) OVER (PARTITION BY dag_id, run_id, task_id, try_number) AS total_lines
    FROM log_distinct
),
tail300 AS (
    SELECT * FROM log_ranked WHERE r <= 300
),
cls_lines AS (
    SELECT dag_id, run_id, task_id, try_number,
           count(*) AS tail_lines,
           CASE WHEN bool_or(contains(message, 'Failure in test ')) THEN 'data_quality'
                WHEN bool_or(contains(message, 'cannot be resolved') OR contains(message, 'UNRESOLVED_COLUMN')) THEN 'missing_column'
                WHEN bool_or(contains(message, 'Compilation Error')) THEN 'compile_error'
                ELSE 'unknown' END AS error_type,
           arg_min(message, line_no) FILTER (WHERE contains(message, 'Failure in test ')) AS dq_line,
           arg_min(message, line_no) FILTER (WHERE contains(message, ' in model ')) AS mc_line,
           arg_min(message, line_no) FILTER (WHERE contains(message, 'Compilation Error')) AS ce_line,
           arg_min(message, line_no) FILTER (WHERE contains(message, 'cannot be resolved')) AS unresolved_line
    FROM tail300
    GROUP BY ALL
),
cls_model AS (
    SELECT *,
           CASE error_type WHEN 'data_quality' THEN dq_line WHEN 'missing_column' THEN mc_line
                           WHEN 'compile_error' THEN ce_line END AS model_line
    FROM cls_lines
),
cls_named AS (
    SELECT *,
           (SELECT n FROM (VALUES ('silver_customers'), ('silver_franchises'), ('silver_suppliers'),
                                  ('silver_transactions'), ('silver_customer_reviews'),
                                  ('gold_dim_customers'), ('gold_dim_suppliers'), ('gold_dim_franchises'),
                                  ('gold_fact_sales'), ('gold_franchise_performance'), ('gold_customer_ltv'),
                                  ('gold_product_performance'), ('gold_review_sentiment')) AS names(n)
            WHERE instr(model_line, n) > 0
            ORDER BY instr(model_line, n), length(n) DESC LIMIT 1) AS affected_model
    FROM cls_model
),
classified AS (
    SELECT dag_id, run_id, task_id, try_number, error_type, affected_model,
           CASE WHEN error_type = 'missing_column' AND regexp_matches(unresolved_line, '^[^`]*`[^`]*`')
                     THEN regexp_extract(unresolved_line, '^[^`]*`([^`]*)`', 1)
                WHEN error_type = 'data_quality' AND contains(model_line, 'not_null_' || affected_model || '_')
                     THEN split_part(substr(model_line, instr(model_line, 'not_null_' || affected_model || '_')
                                                        + length('not_null_' || affected_model || '_')), ' ', 1)
           END AS affected_column,
           error_type IN ('missing_column', 'compile_error') AS fixable,
           tail_lines
    FROM cls_named
),
risk AS (
    SELECT change_id, files_changed, lines_changed, error_type,
           CASE WHEN len(reasons) = 0 THEN 'low_risk' ELSE 'needs_review' END AS risk_level,
           reasons
    FROM (
        SELECT change_id, files_changed, lines_changed, error_type,
               list_filter([CASE WHEN files_changed > 2 THEN 'too_many_files' END,
                            CASE WHEN lines_changed > 80 THEN 'too_many_lines' END,
                            CASE WHEN error_type IS NULL OR error_type NOT IN ('missing_column', 'compile_error')
                                 THEN 'error_type_not_allowed' END,
                            CASE WHEN bad_path THEN 'disallowed_paths' END], lambda x: x IS NOT NULL) AS reasons
        FROM (
            SELECT change_id, count(DISTINCT path) AS files_changed,
                   CAST(sum(coalesce(added, 0) + coalesce(removed, 0)) AS BIGINT) AS lines_changed,
                   min(error_type) AS error_type,
                   bool_or(NOT coalesce(starts_with(path, 'models/'), false)) AS bad_path
            FROM (SELECT DISTINCT ON (change_id, path) * FROM change_files)
            GROUP BY change_id))
)
