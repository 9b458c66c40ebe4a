-- describe_by_scenario: the result of the query of that name, in DuckDB SQL over the tables as views.
WITH r AS (
  SELECT timestamp, patient_id, CASE WHEN isnan(heart_rate) THEN NULL ELSE heart_rate END AS heart_rate, CASE WHEN isnan(spo2) THEN NULL ELSE spo2 END AS spo2, CASE WHEN isnan(sbp) THEN NULL ELSE sbp END AS sbp, CASE WHEN isnan(dbp) THEN NULL ELSE dbp END AS dbp, CASE WHEN isnan(motion_vibration) THEN NULL ELSE motion_vibration END AS motion_vibration,
         scenario, CASE WHEN isnan(event_time_sec) THEN NULL ELSE event_time_sec END AS event_time_sec
  FROM vitals
), l AS (
  SELECT scenario, 'heart_rate' AS channel, heart_rate AS value FROM r
  UNION ALL SELECT scenario, 'spo2', spo2 FROM r
  UNION ALL SELECT scenario, 'sbp', sbp FROM r
  UNION ALL SELECT scenario, 'dbp', dbp FROM r
)
SELECT scenario, channel, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM l WHERE value IS NOT NULL GROUP BY scenario, channel
