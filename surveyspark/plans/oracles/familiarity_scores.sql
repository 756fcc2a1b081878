-- First logged familiarity score per occupation, numeric where the text is a decimal number.
WITH f AS (
  SELECT o_id, arg_min(score, (logged_at, entry_id)) AS score_text
  FROM familiarity_log WHERE o_id IS NOT NULL AND score IS NOT NULL GROUP BY o_id
)
SELECT o.occupation_code, o.title, f.score_text,
       CASE WHEN regexp_matches(f.score_text, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
            THEN CAST(trim(f.score_text, E' \t\n\r\f\v') AS DOUBLE) END AS score
FROM occupations o LEFT JOIN f ON f.o_id = o.occupation_code
