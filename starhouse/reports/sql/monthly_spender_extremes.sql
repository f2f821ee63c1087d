WITH spending AS (
    SELECT year, month, rpad(month_name, 9, ' ') AS month_name, member_id, member_name, membership_type,
           sum(total) AS total_spent
    FROM calendar_orders JOIN dim_members USING (member_id)
    GROUP BY ALL
),
extremes AS (
    SELECT year, month, 'Highest Spender' AS spending_category,
           first(total_spent ORDER BY total_spent DESC NULLS FIRST) AS amount
    FROM spending GROUP BY year, month
    UNION ALL
    SELECT year, month, 'Lowest Spender', min(total_spent) FROM spending GROUP BY year, month
)
SELECT year, month, month_name, spending_category, member_id, member_name, membership_type, total_spent
FROM spending JOIN extremes USING (year, month)
WHERE total_spent IS NOT DISTINCT FROM amount
