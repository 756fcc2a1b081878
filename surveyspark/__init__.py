"""Spark-native survey and rating analytics.

The package cleans and recodes respondent tables, computes grouped and
stratified means, shares and correlations, weights samples to population
targets, fits weighted least squares models with robust errors and joint
tests, scores text with a caller-supplied language model and rolls the
scores up by group.  Every operator takes and returns Spark DataFrames or
Columns; only summaries whose size does not grow with the data reach the
Spark driver.
"""

__version__ = "0.1.0"
