-- Each payment into a contract at the rate in force when it was made.
SELECT response_id, message_index, output_index, asset, amount, ts, usd::DOUBLE AS usd_amount FROM ({priced_legs}) WHERE direction = 'in'
