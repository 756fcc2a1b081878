-- The regression survey's required columns in declared order.
SELECT objective, subjective, race, education, gender, age, immigration_status FROM survey_responses
