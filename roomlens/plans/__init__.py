"""Query plans: DataFrame-to-DataFrame functions behind every report and table."""
