-- Files and rows per business date and feed, zero for a feed with no file that date.
WITH rows AS (
    SELECT file_name, 'transactions' AS feed FROM txn_feed
    UNION ALL SELECT file_name, 'terminals' FROM terminal_feed
    UNION ALL SELECT file_name, 'blacklist' FROM blacklist_feed
), dated AS (
    SELECT *, try_strptime(regexp_extract(file_name, '(^|[^0-9])([0-9]{8})($|[^0-9])', 2), '%d%m%Y')::DATE AS batch_dt
    FROM rows
), grid AS (
    SELECT d.batch_dt, f.feed
    FROM (SELECT DISTINCT batch_dt FROM dated WHERE batch_dt IS NOT NULL) d,
         (VALUES ('transactions'), ('terminals'), ('blacklist')) f(feed)
)
SELECT g.batch_dt, g.feed,
       count(DISTINCT d.file_name) AS n_files,
       count(d.file_name) AS n_rows
FROM grid g LEFT JOIN dated d ON d.batch_dt = g.batch_dt AND d.feed = g.feed
GROUP BY g.batch_dt, g.feed
