SELECT served.*, page_no
FROM {{served_records}} served JOIN {{chain_steps}} USING (request_id)
WHERE outcome = 'ok'
