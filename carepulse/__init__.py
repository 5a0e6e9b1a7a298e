"""carepulse: medical-facility and emergency-capacity analytics on Apache Spark.

The library turns a facility directory, landed JSON feed pages, bed
availability readings and search request logs into DataFrame jobs:
table-at-a-time radius searches, directory merges, duplicate audits,
bed-status upserts (batch and Structured Streaming), hexagonal-grid
binning and text preparation for hosted model and translation services.

Every public job is a plain function from DataFrames to a DataFrame, so
Catalyst plans the whole job and the work is spread over the cluster.
"""

__version__ = "0.1.0"
