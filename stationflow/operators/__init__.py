"""DataFrame -> DataFrame operators of the rebalancing workflow."""
