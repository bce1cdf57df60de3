"""DataFrame -> DataFrame transforms: staging, aggregates, joins, marts, checks and KPIs."""
