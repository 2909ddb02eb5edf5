"""DataFrame -> DataFrame operators of the labelling and reconciliation jobs."""
