SELECT CASE
           WHEN feed_pos IN (SELECT feed_pos FROM rejected_rows WHERE feed = 'order_feed') THEN 'rejected'
           WHEN feed_pos IN (SELECT feed_pos FROM unfit_values WHERE feed = 'order_feed') THEN 'unfit_value'
           WHEN built.order_id IS NULL THEN 'repeated_key'
           ELSE coalesce('unknown_' || broken_key, 'published')
       END AS outcome,
       count(*) AS feed_rows, coalesce(sum(amount), 0) AS revenue
FROM (SELECT feed_pos, @money(total) AS amount FROM order_feed) LEFT JOIN fit_orders AS built USING (feed_pos)
GROUP BY outcome
