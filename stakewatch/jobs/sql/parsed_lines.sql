-- Each non-blank raw line with its text fields f and the typed event columns.
WITH split AS (
    SELECT *,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
               lambda x: nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '\"', '"') ELSE x END, '')
           ) AS f
    FROM clickstream_lines WHERE trim(line, ' ') != ''
), numbers AS (
    SELECT *,
           list_transform(f, lambda x:
               CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN try_cast(round(try_cast(x AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END
           ) AS money
    FROM split
)
SELECT line_id, file_name, line, f, money,
       f[1] AS customer_id, f[2] AS age_band, f[3] AS gender, f[4] AS date,
       CASE WHEN regexp_full_match(f[5], '[+-]?\d+') THEN try_cast(f[5] AS INTEGER) END
           AS date_transaction_id,
       f[6] AS event_type, f[7] AS game_type, money[8] AS wager_amount, f[9] AS win_loss,
       money[10] AS win_loss_amount, money[11] AS initial_balance, money[12] AS ending_balance,
       money[13] AS withdrawal_amount, money[14] AS deposit_amount
FROM numbers
