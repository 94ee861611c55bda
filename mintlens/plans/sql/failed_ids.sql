-- Run and coin pairs with any errored or too-short fetch.
SELECT DISTINCT listing_run, coin_id FROM ingest_outcomes
WHERE status IN ('insufficient', 'error')
