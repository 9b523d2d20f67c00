"""Models trained on historical data: final delay, cancellation risk, site clusters and disruption causes."""
