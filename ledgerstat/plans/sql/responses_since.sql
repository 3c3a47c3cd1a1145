-- Every call once.
SELECT DISTINCT response_id, contract, trigger_address, trigger_unit, response_unit, bounced, response, creation_date FROM responses
