-- Education codes of respondents and parents to four levels; the preset column maps NULL to the top level.
WITH e AS (
  SELECT respondent_id,
         CASE WHEN education IS NULL OR lower(CAST(education AS VARCHAR)) LIKE '%nan' THEN NULL
              WHEN education <= 6 THEN 'High school or less'
              WHEN education >= 7 AND education <= 10 THEN 'Some college or associate degree'
              WHEN education = 11 THEN 'Bachelor''s degree' ELSE 'Master''s degree or higher' END AS education,
         CASE WHEN education_mother IS NULL OR lower(CAST(education_mother AS VARCHAR)) LIKE '%nan' THEN NULL
              WHEN education_mother <= 6 THEN 'High school or less'
              WHEN education_mother >= 7 AND education_mother <= 10 THEN 'Some college or associate degree'
              WHEN education_mother = 11 THEN 'Bachelor''s degree' ELSE 'Master''s degree or higher' END AS education_mother,
         CASE WHEN education_father IS NULL OR lower(CAST(education_father AS VARCHAR)) LIKE '%nan' THEN NULL
              WHEN education_father <= 6 THEN 'High school or less'
              WHEN education_father >= 7 AND education_father <= 10 THEN 'Some college or associate degree'
              WHEN education_father = 11 THEN 'Bachelor''s degree' ELSE 'Master''s degree or higher' END AS education_father
  FROM survey_profiles
)
SELECT respondent_id, education, coalesce(education, 'Master''s degree or higher') AS education_preset,
       education_mother, education_father
FROM e
