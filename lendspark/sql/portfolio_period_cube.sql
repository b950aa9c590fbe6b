WITH dated AS (
    SELECT r.date_role, strptime(CAST(r.key AS VARCHAR), '%Y%m%d')::DATE AS day, l.*
    FROM warehouse_loan l, LATERAL (VALUES ('origination', l.OriginationDateKey), ('disbursement', l.DisbursementDateKey),
                                           ('maturity', l.MaturityDateKey)) AS r(date_role, key)
    WHERE r.key IS NOT NULL
)
SELECT date_role, g.grain, CAST(date_trunc(g.grain, day) AS DATE) AS period_start, b.breakdown,
       CASE b.breakdown WHEN 'loan_type' THEN LoanType WHEN 'channel' THEN Channel WHEN 'status' THEN Status END AS segment,
       count(*) AS loan_count, coalesce(sum(ApprovedAmount), 0) AS approved, coalesce(sum(DisbursedAmount), 0) AS disbursed,
       coalesce(sum(TotalPaidAmount), 0) AS repaid, coalesce(sum(OutstandingPrincipal), 0) AS outstanding,
       coalesce(sum(DefaultFlag), 0) AS default_count
FROM dated, (VALUES ('day'), ('month'), ('quarter'), ('year')) AS g(grain),
     (VALUES ('all'), ('loan_type'), ('channel'), ('status')) AS b(breakdown)
GROUP BY ALL
