"""Viewing-log analytics on Spark: cleaning, engagement summaries, rankings, reports and refresh jobs."""
