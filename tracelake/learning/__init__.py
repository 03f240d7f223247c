"""Models trained on the logs: routing, latency, step-limit risk, answer probability and question topics."""
