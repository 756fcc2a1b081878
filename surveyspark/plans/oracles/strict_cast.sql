-- Ratings of the descriptive survey with NaN as NULL.
SELECT respondent_id,
       CASE WHEN lower(CAST(objective AS VARCHAR)) LIKE '%nan' THEN NULL ELSE objective END AS objective,
       CASE WHEN lower(CAST(subjective AS VARCHAR)) LIKE '%nan' THEN NULL ELSE subjective END AS subjective
FROM survey_profiles
