WITH eligible AS (
    SELECT campaign_id, member_id
    FROM (SELECT *, unnest(tiers) AS membership_type FROM real_campaigns) JOIN dim_members USING (membership_type)
    WHERE greatest(first_day, join_date) <= least(last_day, expiration_date)
)
SELECT campaign_id, count(member_id) AS eligible_members, count(used) AS responders,
       responders / nullif(eligible_members, 0) AS response_rate
FROM real_campaigns
LEFT JOIN eligible USING (campaign_id)
LEFT JOIN (SELECT DISTINCT campaign_id, member_id, true AS used FROM fact_orders) USING (campaign_id, member_id)
GROUP BY campaign_id
