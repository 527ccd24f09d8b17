"""auditspark: cloud audit-log anomaly detection on Spark.

Audit events are cleaned and deduplicated, assigned to a cloud service,
aggregated into one behavioural feature row per (service, account), scored by
rules and by isolation forests, and evaluated against labels. All work is
expressed as DataFrame plans; Python workers only fit and walk forest trees.
"""

__version__ = "0.1.0"
