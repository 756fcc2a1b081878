-- Race codes to six groups by exact value; NULL stays NULL, or is White in the preset column.
WITH r AS (
  SELECT respondent_id,
         CASE WHEN race IS NULL OR lower(CAST(race AS VARCHAR)) LIKE '%nan' THEN NULL
              WHEN race = 1 THEN 'American Indian or Alaska Native' WHEN race = 2 THEN 'Asian'
              WHEN race = 3 THEN 'Black or African American'
              WHEN race = 4 THEN 'Native Hawaiian, other Pacific Islander, other race, or multiracial'
              WHEN race = 6 THEN 'Hispanic or Latino' ELSE 'White' END AS race
  FROM survey_profiles
)
SELECT respondent_id, race, coalesce(race, 'White') AS race_preset FROM r
