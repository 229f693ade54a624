"""DataFrame-to-DataFrame building blocks: cleaning, engagement, rankings, audits, catalogue, reach."""
