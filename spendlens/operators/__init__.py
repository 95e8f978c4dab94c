"""DataFrame-in, DataFrame-out operators of the service's jobs."""
