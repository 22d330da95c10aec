"""DataFrame transforms: window metrics, rates, alerts, store and audit jobs."""
