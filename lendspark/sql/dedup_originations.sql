SELECT * FROM latest_originations
