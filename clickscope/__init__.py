"""clickscope: clickstream analytics for video-on-demand logs on Apache Spark.

The package turns a raw click log (one row per click on a title's page) into
clean tables, summary answers, title recommendations from similar accounts,
per-account behaviour features, correlation and association statistics,
principal-component and correspondence analyses, and user segments from
k-means, hierarchical and density-based clustering.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one plan per job; only small, bounded summaries (eigenproblems of a few
columns, k centroids) are brought to the Spark driver.
"""

__version__ = "0.1.0"
