SELECT a.repaid_from_loans, b.repaid_from_payments, b.unknown_loan_payments,
       CAST(b.repaid_from_payments - a.repaid_from_loans AS DECIMAL(29,2)) AS difference
FROM (SELECT CAST(coalesce(sum(TotalPaidAmount), 0) AS DECIMAL(28,2)) AS repaid_from_loans FROM warehouse_loan) a,
     (SELECT CAST(coalesce(sum(PaymentAmount), 0) AS DECIMAL(28,2)) AS repaid_from_payments,
             CAST(coalesce(sum(PaymentAmount) FILTER (WHERE LoanID NOT IN (SELECT LoanID FROM warehouse_loan)), 0)
                  AS DECIMAL(28,2)) AS unknown_loan_payments
      FROM warehouse_repayment) b
