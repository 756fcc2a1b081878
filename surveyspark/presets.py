"""The study's settings: level labels and orders, recoding tables, targets.

Only this module knows them.  Operators take levels, baselines, thresholds
and targets as parameters; the pipelines pass these values.
"""

from __future__ import annotations

# Collapsed race levels used for weighting and regression, in report order;
# White is the baseline.
RACE_LEVELS = ("Black or African American", "Hispanic or Latino", "Asian", "White")
RACE_BASELINE = "White"
RACE_DEFAULT = "White"

# Collapsed race codes (after truncation to an integer); every other code is White.
RACE_COLLAPSED = {2: "Asian", 3: "Black or African American", 6: "Hispanic or Latino"}

# Detailed race codes of the descriptive survey; every other value is White.
RACE_DETAILED = {
    1.0: "American Indian or Alaska Native",
    2.0: "Asian",
    3.0: "Black or African American",
    4.0: "Native Hawaiian, other Pacific Islander, other race, or multiracial",
    6.0: "Hispanic or Latino",
}
# Detailed race groups in report order.
RACE_DETAILED_LEVELS = (
    "American Indian or Alaska Native",
    "Asian",
    "Black or African American",
    "Native Hawaiian, other Pacific Islander, other race, or multiracial",
    "Hispanic or Latino",
    "White",
)

# Education levels in order; the first is the baseline.
EDUCATION_LEVELS = (
    "High school or less",
    "Some college or associate degree",
    "Bachelor's degree",
    "Master's degree or higher",
)
EDUCATION_BASELINE = "High school or less"
EDUCATION_TOP = "Master's degree or higher"
# Education code ranges (closed); codes in no range fall through to the top level.
EDUCATION_RANGES = (
    (None, 6.0, "High school or less"),
    (7.0, 10.0, "Some college or associate degree"),
    (11.0, 11.0, "Bachelor's degree"),
)

# Gender levels, baseline first, and the answers that map to them.
GENDER_MALE = "Male"
GENDER_FEMALE = "Female"
GENDER_LEVELS = ("Male", "Female")
GENDER_BASELINE = "Male"
GENDER_CODES = {1.0: "Male", 2.0: "Female"}
GENDER_MALE_WORDS = ("m", "male", "man", "men", "boy")
GENDER_FEMALE_WORDS = ("f", "female", "woman", "women", "girl")

# Immigration levels, baseline first, and their integer codes.
IMMIGRATION_LEVELS = ("Non-immigrant", "Immigrant")
IMMIGRATION_BASELINE = "Non-immigrant"
IMMIGRATION_CODES = {1: "Non-immigrant", 2: "Immigrant"}

# Population shares of the race levels; they sum to 0.979 and are not rescaled.
RACE_TARGETS = {
    "Black or African American": 0.137,
    "Hispanic or Latino": 0.200,
    "Asian": 0.067,
    "White": 0.575,
}

# A familiarity score strictly above this means "familiar with AI".
FAMILIAR_THRESHOLD = 4.0

# Scoring horizons in order.
HORIZONS = ("1 year", "5 years", "10 years", "20 years")

# Multiplier of the standard error for slope intervals in the figures.
SLOPE_Z = 1.96
# Two-sided 95% normal quantile for coefficient intervals.
COEF_Z = 1.959964

# Age 0 means "not answered".
AGE_MISSING_VALUE = 0.0
