"""DataFrame operators: warehouse build, reports and profiling."""
