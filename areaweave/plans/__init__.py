"""Feature pipeline stages and one job per table or report."""
