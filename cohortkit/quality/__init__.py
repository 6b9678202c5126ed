"""Data profiling and data quality jobs for checking the input before running a study."""
