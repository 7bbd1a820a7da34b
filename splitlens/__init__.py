"""Analysis of A/B experiments on Spark.

From daily user activity the library selects an experiment's audience, rolls it up to one row
per user with conversion and money metrics, linearises ratio metrics, compares every treatment
arm with the control by a pooled proportion z-test and a bucketed Student t-test, applies Holm's
correction and publishes lift and significance reports to files or a results store.

Every operator is a function from DataFrames to DataFrames; nothing is collected to the driver
except the analysis requests themselves, which form a small control table.
"""

from splitlens.spec import ExperimentSpec

__all__ = ["ExperimentSpec"]
