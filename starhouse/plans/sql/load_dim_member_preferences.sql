SELECT * FROM dim_member_preferences
