-- Post-stratified profile of each race, gender, education and immigration level of the analytic sample.
WITH s AS ({{analytic_sample}}),
long AS (
  SELECT 'race' AS factor, race AS level, objective_z AS x, subjective_z AS y, weight AS w FROM s
  UNION ALL SELECT 'gender', gender, objective_z, subjective_z, weight FROM s
  UNION ALL SELECT 'education', education, objective_z, subjective_z, weight FROM s
  UNION ALL SELECT 'immigration', immigration, objective_z, subjective_z, weight FROM s
), lv AS (
  SELECT * FROM (VALUES
    ('race', 1, 'Black or African American'), ('race', 2, 'Hispanic or Latino'), ('race', 3, 'Asian'),
    ('race', 4, 'White'), ('gender', 1, 'Male'), ('gender', 2, 'Female'),
    ('education', 1, 'High school or less'), ('education', 2, 'Some college or associate degree'),
    ('education', 3, 'Bachelor''s degree'), ('education', 4, 'Master''s degree or higher'),
    ('immigration', 1, 'Non-immigrant'), ('immigration', 2, 'Immigrant')) AS t(factor, level_order, level)
), m AS (
  SELECT factor, level, count(*) AS n, sum(w) AS sw, sum(w * w) AS sww,
         sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my
  FROM long GROUP BY 1, 2
), c AS (
  SELECT l.factor, l.level, sum(l.w * (l.x - m.mx) * (l.x - m.mx)) AS sxx,
         sum(l.w * (l.y - m.my) * (l.y - m.my)) AS syy, sum(l.w * (l.x - m.mx) * (l.y - m.my)) AS sxy
  FROM long l JOIN m USING (factor, level) GROUP BY 1, 2
)
SELECT m.factor, CAST(lv.level_order AS INTEGER) AS level_order, m.level, CAST(m.n AS BIGINT) AS n,
       m.sw AS weight_sum, m.sw * m.sw / m.sww AS effective_n, m.mx AS mean_objective_z,
       m.my AS mean_subjective_z,
       CASE WHEN m.n >= 2 AND c.sxx > 1e-12 AND c.syy > 1e-12
            THEN greatest(-1.0, least(1.0, c.sxy / sqrt(c.sxx * c.syy))) END AS r
FROM m JOIN c USING (factor, level) JOIN lv USING (factor, level)
