-- One row per point of each array of every successful chart reply.
WITH r AS (
  SELECT coin_id, frequency, observed_at,
         json_transform(body, '{"prices": "DOUBLE[][]", "market_caps": "DOUBLE[][]",
                                "total_volumes": "DOUBLE[][]"}') AS j
  FROM chart_replies
  WHERE status = 200 AND json_valid(body)
),
arrays AS (
  SELECT coin_id, frequency, observed_at, 'prices' AS series, j.prices AS pts FROM r
  UNION ALL
  SELECT coin_id, frequency, observed_at, 'market_caps', j.market_caps FROM r
  UNION ALL
  SELECT coin_id, frequency, observed_at, 'total_volumes', j.total_volumes FROM r
),
idx AS (
  SELECT *, unnest(generate_series(1, len(pts))) AS i FROM arrays WHERE len(pts) > 0
)
SELECT coin_id, frequency, observed_at, series, (i - 1)::INTEGER AS position,
       make_timestamp((pts[i][1] * 1000)::BIGINT) AS "timestamp", pts[i][2] AS value
FROM idx
