"""cohortlens: cohort retention and categorical significance analysis on Spark DataFrames.

The library turns an entity-by-period history (students by term) into a
retention status per entity, attaches the programme each entity attended
(orientation sessions), and reports per-group retention with chi-square tests,
contingency tables and residuals.  Every operator takes and returns
DataFrames, so all cohorts run in one distributed plan.
"""

__version__ = "0.1.0"
