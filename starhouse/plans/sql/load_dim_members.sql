SELECT * FROM dim_members
