"""ledgerwatch: transaction monitoring and fraud-risk scoring on Spark.

The package turns six raw card-payment tables (customers, accounts, merchants,
transactions, fraud alerts and analyst cases) into cleaned transactions,
per-account behavioural features, explainable rule scores, an isolation-forest
anomaly score, review queues, dashboard views, data-quality audits and report
aggregates. Every step is a ``DataFrame -> DataFrame`` function, so the whole
chain is one lazy plan that Catalyst optimises and Spark distributes.
"""

from ledgerwatch.settings import RuleSettings, DEFAULT_SETTINGS

# Part of every stored-stage key: stages stored by another version are not reused.
__version__ = "0.1.0"

__all__ = ["RuleSettings", "DEFAULT_SETTINGS", "__version__"]
