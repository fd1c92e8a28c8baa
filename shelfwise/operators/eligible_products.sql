WITH ${eligible}
SELECT product_id, internal_ref FROM eligible
