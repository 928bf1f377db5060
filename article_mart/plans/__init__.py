"""Query plans over the articles and the star: summaries, rankings, reports and the catalog."""
