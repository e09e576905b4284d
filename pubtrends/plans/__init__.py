"""Plans: reports composed from operators, the crawl and refresh jobs, and
ready-to-run queries over a folder of input tables."""
