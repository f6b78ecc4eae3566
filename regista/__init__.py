"""regista: a versioned company register built from monthly full snapshots, on Spark.

Landed snapshot lines are scanned, cleaned, validated and encoded with lookup codes; each
company's records are compared with the open versions of a type-2 history, which gains new
versions and closes replaced ones. Quality metrics, file checks, an audit log, archive
acquisition and streaming ingestion surround that core.
"""

__version__ = "0.1.0"
