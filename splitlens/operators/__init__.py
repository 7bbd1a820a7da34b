"""DataFrame operators of the analysis: cohort selection, unit rollup, arm statistics, tests,
multiple-testing correction, reports and monitoring."""
