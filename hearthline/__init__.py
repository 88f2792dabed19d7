"""Reports, audits and models for homeless-services enrollment records, on Apache Spark.

`hearthline.jobs` lists every job. Each one takes a Spark session and a table directory, and is built from
DataFrame transformations that can be used on their own.
"""

__version__ = "0.1.0"
