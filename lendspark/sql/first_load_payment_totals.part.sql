SELECT LoanID, sum(PaymentAmount) AS paid, sum(PrincipalComponent) AS principal,
       count(*) FILTER (WHERE PaymentStatus = 'Late') AS late_n,
       count(*) FILTER (WHERE PaymentStatus = 'Missed') AS missed_n,
       count(*) FILTER (WHERE lower(rtrim(PaymentStatus)) = 'late') AS lenient_late_n,
       count(*) FILTER (WHERE lower(rtrim(PaymentStatus)) = 'missed') AS lenient_missed_n
FROM keyed_payments GROUP BY LoanID
