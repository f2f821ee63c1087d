SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, store_id,
       greatest(a.first_day, b.first_day) AS overlap_start, least(a.last_day, b.last_day) AS overlap_end,
       (overlap_end - overlap_start + 1)::INT AS overlap_days,
       len(list_intersect(a.tiers, b.tiers))::INT AS common_tiers
FROM real_campaigns AS a JOIN real_campaigns AS b USING (store_id)
WHERE a.campaign_id < b.campaign_id AND overlap_days > 0 AND common_tiers > 0
