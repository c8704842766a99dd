-- Distinct source rows that no incremental load can pick up: both stamps NULL.
SELECT DISTINCT 'bank_clients' AS source, client_id AS key_value
FROM (SELECT DISTINCT * FROM bank_clients) WHERE create_dt IS NULL AND update_dt IS NULL
UNION ALL
SELECT DISTINCT 'bank_accounts', account
FROM (SELECT DISTINCT * FROM bank_accounts) WHERE create_dt IS NULL AND update_dt IS NULL
UNION ALL
SELECT DISTINCT 'bank_cards', card_num
FROM (SELECT DISTINCT * FROM bank_cards) WHERE create_dt IS NULL AND update_dt IS NULL
