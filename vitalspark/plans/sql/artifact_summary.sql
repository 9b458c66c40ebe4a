-- artifact_summary: the result of the query of that name, in DuckDB SQL over the tables as views.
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
), s AS (
  SELECT patient_id, seq,
    coalesce(abs(heart_rate - lag(heart_rate) OVER w) > 30, false) AS seed_heart_rate,
    coalesce(abs(heart_rate - lag(heart_rate) OVER w) > 30, false) AND lead(seq, 3) OVER w IS NOT NULL AND (coalesce(lead(heart_rate, 1) OVER w - heart_rate > 0, false) OR coalesce(lead(heart_rate, 2) OVER w - lead(heart_rate, 1) OVER w > 0, false) OR coalesce(lead(heart_rate, 3) OVER w - lead(heart_rate, 2) OVER w > 0, false)) AND (coalesce(lead(heart_rate, 1) OVER w - heart_rate <= 0, false) OR coalesce(lead(heart_rate, 2) OVER w - lead(heart_rate, 1) OVER w <= 0, false) OR coalesce(lead(heart_rate, 3) OVER w - lead(heart_rate, 2) OVER w <= 0, false)) AS ext_heart_rate,
    coalesce(abs(spo2 - lag(spo2) OVER w) > 5, false) AS seed_spo2,
    coalesce(abs(spo2 - lag(spo2) OVER w) > 5, false) AND lead(seq, 3) OVER w IS NOT NULL AND (coalesce(lead(spo2, 1) OVER w - spo2 > 0, false) OR coalesce(lead(spo2, 2) OVER w - lead(spo2, 1) OVER w > 0, false) OR coalesce(lead(spo2, 3) OVER w - lead(spo2, 2) OVER w > 0, false)) AND (coalesce(lead(spo2, 1) OVER w - spo2 <= 0, false) OR coalesce(lead(spo2, 2) OVER w - lead(spo2, 1) OVER w <= 0, false) OR coalesce(lead(spo2, 3) OVER w - lead(spo2, 2) OVER w <= 0, false)) AS ext_spo2,
    coalesce(abs(sbp - lag(sbp) OVER w) > 40, false) AS seed_sbp,
    coalesce(abs(sbp - lag(sbp) OVER w) > 40, false) AND lead(seq, 3) OVER w IS NOT NULL AND (coalesce(lead(sbp, 1) OVER w - sbp > 0, false) OR coalesce(lead(sbp, 2) OVER w - lead(sbp, 1) OVER w > 0, false) OR coalesce(lead(sbp, 3) OVER w - lead(sbp, 2) OVER w > 0, false)) AND (coalesce(lead(sbp, 1) OVER w - sbp <= 0, false) OR coalesce(lead(sbp, 2) OVER w - lead(sbp, 1) OVER w <= 0, false) OR coalesce(lead(sbp, 3) OVER w - lead(sbp, 2) OVER w <= 0, false)) AS ext_sbp,
    coalesce(abs(dbp - lag(dbp) OVER w) > 30, false) AS seed_dbp,
    coalesce(abs(dbp - lag(dbp) OVER w) > 30, false) AND lead(seq, 3) OVER w IS NOT NULL AND (coalesce(lead(dbp, 1) OVER w - dbp > 0, false) OR coalesce(lead(dbp, 2) OVER w - lead(dbp, 1) OVER w > 0, false) OR coalesce(lead(dbp, 3) OVER w - lead(dbp, 2) OVER w > 0, false)) AND (coalesce(lead(dbp, 1) OVER w - dbp <= 0, false) OR coalesce(lead(dbp, 2) OVER w - lead(dbp, 1) OVER w <= 0, false) OR coalesce(lead(dbp, 3) OVER w - lead(dbp, 2) OVER w <= 0, false)) AS ext_dbp
  FROM n WINDOW w AS (PARTITION BY patient_id ORDER BY seq)
), spikes AS (
  SELECT patient_id, seq,
    seed_heart_rate OR coalesce(lag(ext_heart_rate, 1) OVER w, false) OR coalesce(lag(ext_heart_rate, 2) OVER w, false) OR seed_spo2 OR coalesce(lag(ext_spo2, 1) OVER w, false) OR coalesce(lag(ext_spo2, 2) OVER w, false) OR seed_sbp OR coalesce(lag(ext_sbp, 1) OVER w, false) OR coalesce(lag(ext_sbp, 2) OVER w, false) OR seed_dbp OR coalesce(lag(ext_dbp, 1) OVER w, false) OR coalesce(lag(ext_dbp, 2) OVER w, false) AS artifact_spike
  FROM s WINDOW w AS (PARTITION BY patient_id ORDER BY seq)
), f AS (
  SELECT n.*, coalesce(heart_rate < 40 OR heart_rate > 200, false) OR coalesce(spo2 < 70 OR spo2 > 100, false) OR coalesce(sbp < 60 OR sbp > 250, false) OR coalesce(dbp < 40 OR dbp > 150, false) AS artifact_range, spikes.artifact_spike, heart_rate IS NULL OR spo2 IS NULL OR sbp IS NULL OR dbp IS NULL AS artifact_dropout,
         coalesce(max(CASE WHEN motion_vibration > 2.0 THEN 1 ELSE 0 END) OVER (PARTITION BY patient_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) = 1, false) AS artifact_motion
  FROM n JOIN spikes USING (patient_id, seq)
), g AS (
  SELECT *, artifact_range OR artifact_spike OR artifact_dropout OR artifact_motion AS artifact_any FROM f
)
SELECT patient_id,
       CAST(count(*) AS BIGINT) AS total_samples,
       CAST(count_if(artifact_range) AS BIGINT) AS range_artifacts,
       CAST(count_if(artifact_spike) AS BIGINT) AS spike_artifacts,
       CAST(count_if(artifact_dropout) AS BIGINT) AS dropout_artifacts,
       CAST(count_if(artifact_motion) AS BIGINT) AS motion_artifacts,
       CAST(count_if(artifact_any) AS BIGINT) AS total_artifacts,
       100.0 * count_if(artifact_any) / count(*) AS artifact_percentage
FROM g GROUP BY ROLLUP (patient_id)
