-- Gender answers to Male, Female or NULL: numbers 1 and 2, else common words in any case and padding.
SELECT respondent_id, gender AS gender_raw,
       CASE WHEN regexp_matches(gender, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$')
            THEN CASE CAST(regexp_extract(gender, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END
            WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('m', 'male', 'man', 'men', 'boy') THEN 'Male'
            WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('f', 'female', 'woman', 'women', 'girl') THEN 'Female'
       END AS gender
FROM survey_responses
