-- Valid transaction rows delivered in a file dated after their own day.
WITH scanned AS (
    SELECT
        try_strptime(regexp_extract(file_name, '(^|[^0-9])([0-9]{8})($|[^0-9])', 2), '%d%m%Y')::DATE AS batch_dt,
        CASE WHEN regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN TRY_CAST(transaction_date AS TIMESTAMP) END AS trans_date,
        CASE WHEN amount IS NULL OR trim(amount) = '' THEN NULL
             ELSE TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18, 2)) END AS amt,
        (amount IS NULL OR trim(amount) = '' OR TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18, 2)) IS NOT NULL)
            AS amt_ok,
        transaction_date
    FROM txn_feed
)
SELECT batch_dt, CAST(batch_dt - CAST(trans_date AS DATE) AS INTEGER) AS delay_days,
       count(*) AS n_rows, sum(amt) AS amt_total
FROM scanned
WHERE amt_ok AND (transaction_date IS NULL OR transaction_date = '' OR trans_date IS NOT NULL)
  AND batch_dt - CAST(trans_date AS DATE) > 0
GROUP BY 1, 2
