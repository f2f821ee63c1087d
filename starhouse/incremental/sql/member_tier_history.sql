SELECT * FROM tier_periods
