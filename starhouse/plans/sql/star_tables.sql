-- The cleaned feeds, the nine tables, and the few derived tables that several statements share.
WITH member_rows AS (
    SELECT * FROM (
        SELECT delivered, feed_pos, @text(member_id) AS member_id, @text(member_name) AS member_name,
               @text(membership_type) AS membership_type,
               @date(join_date) AS join_date, @date(expiration_date) AS expiration_date
        FROM (SELECT false AS delivered, * FROM member_feed UNION ALL SELECT true, * FROM member_delta_feed)
    )
    WHERE member_id IS NOT NULL AND join_date IS NOT NULL AND expiration_date IS NOT NULL
),
campaign_rows AS (
    SELECT * FROM (
        SELECT feed_pos, @text(campaign_id) AS campaign_id, @text(target_audience) AS target_audience,
               @text(store_id) AS store_id,
               @date(campaign_start_date) AS campaign_start_date, @date(campaign_end_date) AS campaign_end_date
        FROM marketing_feed
    )
    WHERE campaign_id IS NOT NULL AND campaign_start_date IS NOT NULL AND campaign_end_date IS NOT NULL
    UNION ALL
    SELECT NULL, 'NONE', 'No Campaign', 'NONE', DATE '2020-01-01', DATE '2099-12-31'
),
order_rows AS (
    SELECT * FROM (
        SELECT delivered, feed_pos, @text(order_id) AS order_id, @text(member_id) AS member_id,
               coalesce(@text(store_id), 'NONE') AS store_id, coalesce(@text(campaign_id), 'NONE') AS campaign_id,
               @date(order_date) AS order_date, @money(subtotal) AS subtotal, @money(total) AS total
        FROM (SELECT false AS delivered, * FROM order_feed UNION ALL SELECT true, * FROM order_delta_feed)
    )
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
),
preference_rows AS (
    SELECT feed_pos, member_id, preference AS preference_description
    FROM preference_feed
    WHERE @text(member_id) IS NOT NULL AND @text(preference) IS NOT NULL
),
order_lines AS (
    SELECT feed_pos, order_id, item_name, @money(price) AS price
    FROM order_item_feed
    WHERE @text(order_id) IS NOT NULL AND @text(item_name) IS NOT NULL
),
status_rows AS (
    SELECT feed_pos, order_id, status, @timestamp(status_timestamp) AS status_timestamp
    FROM order_status_feed
    WHERE @text(order_id) IS NOT NULL AND @text(status) IS NOT NULL AND @timestamp(status_timestamp) IS NOT NULL
),
dim_dates AS (
    SELECT day::DATE AS date_id, (isodow(day) - 1)::INT AS day_of_week, dayname(day) AS day_name,
           month(day)::INT AS month, monthname(day) AS month_name, quarter(day)::INT AS quarter,
           year(day)::INT AS year, isodow(day) > 5 AS is_weekend
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS days (day)
),
dim_stores AS (
    SELECT store_id, 'Store ' || store_id AS store_name FROM order_feed WHERE @text(store_id) IS NOT NULL
    UNION
    SELECT 'NONE', 'No Store' WHERE NOT EXISTS (FROM order_feed WHERE store_id = 'NONE')
),
dim_members AS (
    SELECT * EXCLUDE (delivered, feed_pos) FROM member_rows WHERE NOT delivered
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY feed_pos) = 1
),
dim_campaigns AS (
    SELECT * EXCLUDE (feed_pos) FROM campaign_rows
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY feed_pos NULLS LAST) = 1
),
dim_items AS (
    SELECT row_number() OVER (ORDER BY min(feed_pos)) AS item_id, item_name
    FROM order_item_feed WHERE @text(item_name) IS NOT NULL GROUP BY item_name
),
dim_member_preferences AS (
    SELECT row_number() OVER (ORDER BY feed_pos) AS preference_id, * EXCLUDE (feed_pos) FROM preference_rows
),
fact_orders AS (
    SELECT * EXCLUDE (delivered, feed_pos) FROM order_rows WHERE NOT delivered
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_pos) = 1
),
fact_order_items AS (
    SELECT row_number() OVER (ORDER BY feed_pos) AS order_item_id, order_id, item_id, price
    FROM order_lines JOIN dim_items USING (item_name)
),
fact_order_status AS (
    SELECT row_number() OVER (ORDER BY feed_pos) AS status_id, * EXCLUDE (feed_pos) FROM status_rows
),
calendar_orders AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month
    FROM fact_orders JOIN dim_dates ON order_date = date_id
),
real_campaigns AS (
    SELECT campaign_id, store_id, campaign_start_date AS first_day, campaign_end_date AS last_day,
           list_distinct([nullif(trim(piece, ' '), '') FOR piece IN split(coalesce(target_audience, ''), ',')]) AS tiers
    FROM dim_campaigns WHERE campaign_id <> 'NONE'
),
timed_orders AS (
    SELECT order_id, store_id,
           min(status_timestamp) FILTER (status = 'Submitted') AS submitted_time,
           min(status_timestamp) FILTER (status = 'In Progress') AS in_progress_time,
           min(status_timestamp) FILTER (status = 'Delivered') AS delivered_time,
           date_diff('second', submitted_time, in_progress_time) / 60 AS processing_minutes,
           date_diff('second', in_progress_time, delivered_time) / 60 AS delivery_minutes,
           date_diff('second', submitted_time, delivered_time) / 60 AS total_minutes
    FROM fact_orders LEFT JOIN status_rows USING (order_id)
    GROUP BY order_id, store_id
),
completed_orders AS (
    FROM timed_orders WHERE processing_minutes + delivery_minutes IS NOT NULL
),
corrected_orders AS (
    SELECT * EXCLUDE (delivered, feed_pos), date_trunc('month', order_date)::DATE AS order_month FROM order_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY if(delivered, feed_pos, NULL) DESC NULLS LAST, feed_pos
    )
),
tier_periods AS (
    WITH terms AS (
        FROM (FROM dim_members UNION ALL BY NAME FROM member_rows WHERE delivered)
        QUALIFY row_number() OVER (PARTITION BY member_id, join_date ORDER BY feed_pos DESC NULLS LAST) = 1
    ),
    starts AS (
        FROM terms WINDOW w AS (PARTITION BY member_id ORDER BY join_date)
        QUALIFY row_number() OVER w = 1 OR lag(membership_type) OVER w IS DISTINCT FROM membership_type
    )
    SELECT member_id, (row_number() OVER w)::INT AS version, membership_type, join_date AS valid_from,
           lead(join_date) OVER w - 1 AS valid_to, lead(join_date) OVER w IS NULL AS is_current
    FROM starts WINDOW w AS (PARTITION BY member_id ORDER BY join_date)
),
feed_cells AS (
    SELECT 'member_feed' AS feed, * FROM member_feed
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (feed_pos))))
    UNION ALL SELECT 'preference_feed', * FROM preference_feed
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (feed_pos))))
    UNION ALL SELECT 'marketing_feed', * FROM marketing_feed
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (feed_pos))))
    UNION ALL SELECT 'order_feed', * FROM order_feed
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (feed_pos))))
    UNION ALL SELECT 'order_item_feed', * FROM order_item_feed
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (feed_pos))))
    UNION ALL SELECT 'order_status_feed', * FROM order_status_feed
        UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (feed_pos))))
),
rejected_rows AS (
    SELECT feed, feed_pos, column_name, if(@text(raw_value) IS NULL, 'missing', 'malformed') AS reason, raw_value
    FROM feed_cells
    JOIN (VALUES
        ('member_feed', ['member_id', 'join_date', 'expiration_date']),
        ('preference_feed', ['member_id', 'preference']),
        ('marketing_feed', ['campaign_id', 'campaign_start_date', 'campaign_end_date']),
        ('order_feed', ['order_id', 'order_date']),
        ('order_item_feed', ['order_id', 'item_name']),
        ('order_status_feed', ['order_id', 'status', 'status_timestamp'])
    ) AS rules (feed, required) USING (feed)
    WHERE list_contains(required, column_name) AND CASE
        WHEN column_name LIKE '%date' THEN @date(raw_value) IS NULL
        WHEN column_name LIKE '%timestamp' THEN @timestamp(raw_value) IS NULL
        ELSE @text(raw_value) IS NULL
    END
    QUALIFY row_number() OVER (PARTITION BY feed, feed_pos ORDER BY list_position(required, column_name)) = 1
),
unfit_values AS (
    SELECT feed, feed_pos, column_name,
           CASE
               WHEN column_name NOT IN ('subtotal', 'total', 'price') THEN 'too_long'
               WHEN @numeric(raw_value) THEN 'overflow'
               ELSE 'not_numeric'
           END AS problem,
           length(raw_value)::INT AS value_length
    FROM feed_cells LEFT JOIN (SELECT feed, feed_pos, reason FROM rejected_rows) USING (feed, feed_pos)
    WHERE (reason IS NULL OR column_name = 'item_name' OR feed = 'order_feed' AND column_name = 'store_id')
      AND CASE
          WHEN column_name IN ('subtotal', 'total', 'price')
              THEN @text(raw_value) IS NOT NULL AND @money(raw_value) IS NULL
          WHEN column_name LIKE '%id' OR column_name IN ('membership_type', 'status') THEN length(raw_value) > 50
          WHEN column_name IN ('member_name', 'target_audience', 'item_name') THEN length(raw_value) > 100
          WHEN column_name = 'preference' THEN length(raw_value) > 255
      END
),
orphan_values AS (
    SELECT *, count(*) AS orphan_rows FROM (
        SELECT 'dim_member_preferences' AS table_name, 'member_id' AS column_name, member_id AS orphan_value
            FROM dim_member_preferences ANTI JOIN dim_members USING (member_id)
        UNION ALL SELECT 'dim_campaigns', 'store_id', store_id FROM dim_campaigns ANTI JOIN dim_stores USING (store_id)
        UNION ALL SELECT 'fact_orders', 'member_id', member_id FROM fact_orders ANTI JOIN dim_members USING (member_id)
        UNION ALL SELECT 'fact_orders', 'store_id', store_id FROM fact_orders ANTI JOIN dim_stores USING (store_id)
        UNION ALL SELECT 'fact_orders', 'campaign_id', campaign_id
            FROM fact_orders ANTI JOIN dim_campaigns USING (campaign_id)
        UNION ALL SELECT 'fact_orders', 'order_date', order_date::VARCHAR
            FROM fact_orders ANTI JOIN dim_dates ON order_date = date_id
        UNION ALL SELECT 'fact_order_items', 'item_id', item_id::VARCHAR
            FROM fact_order_items ANTI JOIN dim_items USING (item_id)
        UNION ALL SELECT 'fact_order_items', 'order_id', order_id
            FROM fact_order_items ANTI JOIN fact_orders USING (order_id)
        UNION ALL SELECT 'fact_order_status', 'order_id', order_id
            FROM fact_order_status ANTI JOIN fact_orders USING (order_id)
    )
    WHERE orphan_value IS NOT NULL
    GROUP BY ALL
),
unfit_rows AS (
    SELECT feed, feed_pos AS position FROM unfit_values
),
fit_stores AS (
    SELECT store_id FROM order_feed ANTI JOIN unfit_rows ON feed = 'order_feed' AND feed_pos = position
    WHERE @text(store_id) IS NOT NULL
    UNION SELECT 'NONE'
),
fit_members AS (
    SELECT DISTINCT member_id FROM member_rows ANTI JOIN unfit_rows ON feed = 'member_feed' AND feed_pos = position
    WHERE NOT delivered
),
fit_items AS (
    SELECT DISTINCT item_name
    FROM order_item_feed ANTI JOIN unfit_rows ON feed = 'order_item_feed' AND feed_pos = position
    WHERE @text(item_name) IS NOT NULL
),
fit_campaigns AS (
    SELECT campaign_id, store_id IS NULL OR store_id IN (FROM fit_stores) AS sound
    FROM campaign_rows ANTI JOIN unfit_rows ON feed = 'marketing_feed' AND feed_pos = position
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY feed_pos NULLS LAST) = 1
),
fit_orders AS (
    SELECT feed_pos, order_id, total,
           CASE
               WHEN member_id IS NOT NULL AND member_id NOT IN (FROM fit_members) THEN 'member_id'
               WHEN campaign_id NOT IN (SELECT campaign_id FROM fit_campaigns WHERE sound) THEN 'campaign_id'
               WHEN order_date NOT IN (SELECT date_id FROM dim_dates) THEN 'order_date'
           END AS broken_key
    FROM order_rows ANTI JOIN unfit_rows ON feed = 'order_feed' AND feed_pos = position
    WHERE NOT delivered
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_pos) = 1
),
refreshed_tables AS (
    WITH sound_orders AS (SELECT order_id FROM fit_orders WHERE broken_key IS NULL),
    built (table_name, sound, amount) AS (
        SELECT 'fact_orders', broken_key IS NULL, total FROM fit_orders
        UNION ALL SELECT 'dim_dates', true, NULL FROM dim_dates
        UNION ALL SELECT 'dim_stores', true, NULL FROM fit_stores
        UNION ALL SELECT 'dim_members', true, NULL FROM fit_members
        UNION ALL SELECT 'dim_items', true, NULL FROM fit_items
        UNION ALL SELECT 'dim_campaigns', sound, NULL FROM fit_campaigns
        UNION ALL SELECT 'dim_member_preferences', member_id IN (FROM fit_members), NULL
            FROM preference_rows ANTI JOIN unfit_rows ON feed = 'preference_feed' AND feed_pos = position
        UNION ALL SELECT 'fact_order_items', order_id IN (FROM sound_orders), price
            FROM order_lines ANTI JOIN unfit_rows ON feed = 'order_item_feed' AND feed_pos = position
        UNION ALL SELECT 'fact_order_status', order_id IN (FROM sound_orders), NULL
            FROM status_rows ANTI JOIN unfit_rows ON feed = 'order_status_feed' AND feed_pos = position
        UNION ALL SELECT unnest([
            'dim_members', 'dim_items', 'dim_member_preferences', 'fact_orders', 'fact_order_items', 'fact_order_status'
        ]), NULL, NULL
    )
    SELECT table_name, count(*) FILTER (sound) AS rows_stored, count(*) FILTER (NOT sound) AS rows_orphaned,
           sum(amount) FILTER (sound) AS money_sum
    FROM built GROUP BY table_name
)
