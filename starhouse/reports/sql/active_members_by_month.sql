SELECT date_id AS month_start, membership_type, count(*) AS active_members,
       count(*) FILTER (join_date >= date_id) AS joined,
       count(*) FILTER (expiration_date <= last_day(date_id)) AS expiring
FROM dim_dates JOIN dim_members ON join_date <= last_day(date_id) AND expiration_date >= date_id
WHERE day(date_id) = 1 AND join_date <= expiration_date
GROUP BY date_id, membership_type
