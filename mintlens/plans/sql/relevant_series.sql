-- Series with at least three distinct points.
SELECT coin_id, frequency, count(*) AS "rows"
FROM (SELECT DISTINCT * FROM coin_history)
GROUP BY coin_id, frequency HAVING count(*) >= 3
