"""Pay statistics for publication and for dashboards."""
