SELECT * FROM dim_campaigns
