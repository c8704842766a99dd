WITH cells AS (
    SELECT 'transactions' AS feed, file_name, column_name, value
    FROM (SELECT file_name, transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal FROM txn_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal))
    UNION ALL
    SELECT 'terminals', file_name, column_name, value
    FROM (SELECT file_name, terminal_id, terminal_type, terminal_city, terminal_address FROM terminal_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (terminal_id, terminal_type, terminal_city, terminal_address))
    UNION ALL
    SELECT 'blacklist', file_name, column_name, value
    FROM (SELECT file_name, CAST("date" AS DATE)::VARCHAR AS "date", passport FROM blacklist_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ("date", passport))
),
dated AS (
    SELECT feed, file_name, column_name, nullif(rtrim(value, ' '), '') IS NULL AS empty, value,
        try_strptime(nullif(regexp_extract(file_name, '(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)', 1), ''), '%d%m%Y')::DATE AS batch_dt
    FROM cells
)
SELECT feed, file_name, batch_dt, column_name,
    count(*) AS n_rows,
    count(*) FILTER (empty) AS n_empty,
    count(DISTINCT value) FILTER (NOT empty) AS n_distinct,
    CASE WHEN batch_dt IS NOT NULL THEN count(DISTINCT value) FILTER (NOT empty AND NOT EXISTS (
        SELECT 1 FROM dated AS old
        WHERE old.feed = d.feed AND old.column_name = d.column_name AND old.value = d.value AND old.batch_dt < d.batch_dt
    )) END AS n_new
FROM dated AS d
GROUP BY feed, file_name, batch_dt, column_name
