-- Share of respondents with familiarity strictly above 4 per six-level race group.
SELECT CASE WHEN lower(CAST(race AS VARCHAR)) LIKE '%nan' OR race IS NULL THEN 'White'
            WHEN race = 1 THEN 'American Indian or Alaska Native'
            WHEN race = 2 THEN 'Asian'
            WHEN race = 3 THEN 'Black or African American'
            WHEN race = 4 THEN 'Native Hawaiian, other Pacific Islander, other race, or multiracial'
            WHEN race = 6 THEN 'Hispanic or Latino'
            ELSE 'White' END AS race,
       CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN NOT lower(CAST(familarity AS VARCHAR)) LIKE '%nan' AND familarity > 4 THEN 1.0 ELSE 0.0 END) AS share
FROM survey_profiles GROUP BY 1
