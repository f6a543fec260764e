"""CLI jobs grouped by topic. Each job translates its arguments into library calls."""
