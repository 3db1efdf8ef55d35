"""riskmart: a credit-risk datamart built from Spark DataFrame jobs.

Monthly snapshots of a consumer-loan book (loans, financial profiles,
customer attributes and clickstream measures) are stored in a bronze layer,
typed and repaired into a silver layer, and joined into a gold label store
and feature store.  Profiling, delinquency and vintage reports run over the
same tables.  Every step is a lazy DataFrame transformation made of built-in
Spark expressions, so Catalyst plans each job as a whole and executors do
all of the work.
"""

__version__ = "0.1.0"
