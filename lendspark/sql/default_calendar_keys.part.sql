SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS d)
