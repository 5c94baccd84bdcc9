"""DataFrame -> DataFrame operators of the zone-hour demand workload."""
