-- Payments and totals reported by the payroll runs against the ledger.
WITH r AS (
    SELECT CASE WHEN regexp_full_match(payment_date, '[0-9]{8}') THEN CAST(try_strptime(payment_date, '%Y%m%d') AS DATE)
                WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(payment_date, '%Y-%m-%d') AS DATE)
           END AS payment_date,
           lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS kind, payments, total
    FROM payroll_runs
),
runs AS (
    SELECT payment_date, kind, sum(payments) AS run_payments, sum(total) AS run_total
    FROM r WHERE payment_date IS NOT NULL GROUP BY 1, 2
),
posted AS (
    SELECT payment_date, kind, count(*) AS n, coalesce(sum(amount), 0) AS t FROM (
        SELECT DISTINCT id, payment_date, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS kind, amount FROM payroll
    ) GROUP BY 1, 2
)
SELECT runs.*, coalesce(n, 0) AS ledger_payments, coalesce(t, 0) AS ledger_total,
       run_payments = coalesce(n, 0) AND run_total = coalesce(t, 0) AS reconciled
FROM runs LEFT JOIN posted USING (payment_date, kind)
