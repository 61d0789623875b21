-- Stays that any chain of links joins, in either direction, form one episode.
WITH RECURSIVE links AS (
  SELECT hospitalization_id AS a, hospitalization_joined_id AS b FROM hospitalization WHERE hospitalization_joined_id IS NOT NULL
  UNION
  SELECT hospitalization_joined_id, hospitalization_id FROM hospitalization WHERE hospitalization_joined_id IS NOT NULL
), reached AS (
  SELECT a AS id, a AS other FROM links
  UNION
  SELECT id, b FROM reached JOIN links ON other = a
), stays AS (
  SELECT DISTINCT hospitalization_id, patient_id, admission_dttm, discharge_dttm FROM hospitalization
), grouped AS (
  SELECT s.*, coalesce(g.smallest, s.hospitalization_id) AS episode_id
  FROM stays s LEFT JOIN (SELECT id, min(other) AS smallest FROM reached WHERE other IN (SELECT hospitalization_id FROM stays) GROUP BY id) g
    ON g.id = s.hospitalization_id
), episodes AS (
  SELECT episode_id, count(DISTINCT hospitalization_id) AS stays, count(DISTINCT patient_id) AS patients, min(admission_dttm) AS episode_start,
         CASE WHEN count(*) = count(discharge_dttm) THEN max(discharge_dttm) END AS episode_end
  FROM grouped GROUP BY episode_id
)
SELECT DISTINCT g.hospitalization_id, e.* FROM grouped g JOIN episodes e USING (episode_id)
