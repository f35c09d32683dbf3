"""paddock: batch loads, keyed upserts, reports and rankings for dated competition-results feeds
on Spark.  See the README for the layout; ``paddock.entrypoints`` holds ready-to-run jobs."""
