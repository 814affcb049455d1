"""DataFrame operators of the freight report and its summaries."""
