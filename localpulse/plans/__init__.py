"""Jobs: the warehouse build, the dashboard queries, reports and exports."""
