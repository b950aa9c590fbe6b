SELECT l.*, coalesce(t.principal, 0) AS p, CAST(coalesce(t.paid, 0) AS DECIMAL(18,2)) AS total_paid,
       (coalesce(t.missed_n, 0) >= 1 OR coalesce(t.late_n, 0) >= 2) AS troubled,
       (coalesce(t.lenient_missed_n, 0) >= 1 OR coalesce(t.lenient_late_n, 0) >= 2) AS lenient_troubled
FROM keyed_loans l LEFT JOIN first_load_payment_totals t ON t.LoanID = l.LoanID
