"""Study definitions, and the jobs that build and count their cohorts."""
