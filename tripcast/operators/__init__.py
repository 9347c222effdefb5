"""DataFrame -> DataFrame steps of the trip workload."""
