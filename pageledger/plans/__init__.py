"""Query plan patterns shared by operators to distribute skewed keys and large inputs across the cluster."""
