"""DataFrame operators: cleaning, history features, scoring, views and reports."""
