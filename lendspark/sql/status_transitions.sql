SELECT PreviousStatus, Status AS NewStatus, CAST(count(*) AS BIGINT) AS loan_count,
       CAST(sum(DefaultFlag - coalesce(PreviousDefaultFlag, 0)) AS BIGINT) AS default_change
FROM refreshed_loans GROUP BY PreviousStatus, Status
