-- The bad raw lines, each with its first fault.
WITH texts AS {parsed_lines}
SELECT line_id, file_name, line,
       CASE WHEN line = 'customer_id,age_band,gender,date,date_transaction_id,event_type,game_type,'
                     || 'wager_amount,win_loss,win_loss_amount,initial_balance,ending_balance,'
                     || 'withdrawal_amount,deposit_amount' THEN 'header'
            WHEN len(f) != 14 THEN 'field_count'
            WHEN f[5] IS NOT NULL AND date_transaction_id IS NULL
              OR len(list_filter([8, 10, 11, 12, 13, 14],
                                 lambda i: f[i] IS NOT NULL AND money[i] IS NULL)) > 0
                 THEN 'bad_number'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN day IS NULL THEN 'bad_date' END AS reason
FROM texts LEFT JOIN {days_of_texts} USING (date)
WHERE reason IS NOT NULL
