SELECT * FROM staged_originations
