"""tracelens: analysis of data-centre cluster traces on Spark.

Typed readers for the six trace tables, and DataFrame operators for
capacity, workload, scheduling, usage and hot-machine analyses. Every
operator takes and returns DataFrames built from built-in Spark
expressions, so Catalyst plans the whole analysis and nothing is collected
to the driver.
"""

__version__ = "0.1.0"
