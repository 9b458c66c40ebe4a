-- elapsed_seconds: the result of the query of that name, in DuckDB SQL over the tables as views.
WITH r AS (
  SELECT timestamp, patient_id, CASE WHEN isnan(heart_rate) THEN NULL ELSE heart_rate END AS heart_rate, CASE WHEN isnan(spo2) THEN NULL ELSE spo2 END AS spo2, CASE WHEN isnan(sbp) THEN NULL ELSE sbp END AS sbp, CASE WHEN isnan(dbp) THEN NULL ELSE dbp END AS dbp, CASE WHEN isnan(motion_vibration) THEN NULL ELSE motion_vibration END AS motion_vibration,
         scenario, CASE WHEN isnan(event_time_sec) THEN NULL ELSE event_time_sec END AS event_time_sec
  FROM vitals
), n AS (
  SELECT *, row_number() OVER (
      PARTITION BY patient_id
      ORDER BY timestamp, heart_rate NULLS FIRST, spo2 NULLS FIRST, sbp NULLS FIRST,
               dbp NULLS FIRST, motion_vibration NULLS FIRST) - 1 AS seq
  FROM r
)
SELECT patient_id, seq, timestamp,
       epoch_us(timestamp - first_value(timestamp) OVER (PARTITION BY patient_id ORDER BY seq)) / 1e6 AS elapsed_sec
FROM n
