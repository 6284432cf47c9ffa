"""tallyscope: audit recurring billing charges with Spark.

Each billing cycle lands as a workbook whose rows hold a billing code's
amount in the active month beside its five previous months.  The library
scores every row against its own history and against its cycle, applies
three separate anomaly rule sets, keeps the registry of cycles and codes,
tracks analyst cases and notes, and builds the reports and exports that
reviewers read.  Everything is a DataFrame transformation, so the same code
runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
