"""DataFrame operators of the staging-to-raw load and of the checks and reports around it."""
