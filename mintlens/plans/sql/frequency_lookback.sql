-- Daily rows within the 365 days up to 2026-12-31 00:00 UTC.
SELECT * FROM coin_history
WHERE frequency = 'daily'
  AND "timestamp" BETWEEN TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 365 DAY
                      AND TIMESTAMP '2026-12-31 00:00:00'
