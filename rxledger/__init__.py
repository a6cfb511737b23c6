"""rxledger: pharmacy claims analytics on Apache Spark.

Validates raw pharmacy rosters, claims and reverts, and computes claim
metrics, the cheapest chains per drug and each drug's most prescribed
quantities, in batch, incrementally or over streams.
"""

__version__ = "0.1.0"
