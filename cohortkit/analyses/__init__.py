"""Jobs that describe a cohort and compare its arms: history, treatment, cost and outcomes."""
